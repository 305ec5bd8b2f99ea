-- uses: position_retractions
-- What the job gives when no record arrives in a later micro-batch than a newer one of its key.
SELECT * FROM position_retractions
