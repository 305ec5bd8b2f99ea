"""Change data capture (CDC) events from the source database, with before and after row images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.columns import any_of, first_matching_rule
from tallyhouse.model import SOURCE_ENTITIES, SOURCE_FIELDS, Entity

# Snapshot read, insert, update and delete.
OPS = ("r", "c", "u", "d")

KEY_FIELDS = tuple(
    name
    for name in SOURCE_FIELDS
    if any(name in entity.key for entity in SOURCE_ENTITIES)
)


def is_key_field(name: str) -> Column:
    """Return whether a field is part of the primary key of the event's source table."""
    return col("source_table").isin([e.topic for e in SOURCE_ENTITIES if name in e.key])


def is_table_field(name: str) -> Column:
    """Return whether a field belongs to the event's source table."""
    return col("source_table").isin(
        [e.topic for e in SOURCE_ENTITIES if name in e.fields]
    )


def mask_row_image(image: str) -> Column:
    """Null out the fields of a row image that do not belong to the event's source table."""
    return struct(
        *(
            when(is_table_field(name), col(image)[name]).alias(name)
            for name in SOURCE_FIELDS
        )
    )


def interpret(events_df: DataFrame) -> DataFrame:
    """Validate and flatten CDC events, adding ``reason``, ``is_delete`` and the row's fields.

    Deletes take their key from the before image; other events use the after image. ``reason``
    holds the validation error, or null for a valid event.
    """
    is_delete = col("op") == "d"
    image_expr = when(is_delete, col("before_row")).otherwise(col("after_row"))
    row_image = col("_image")
    reason = first_matching_rule(
        unknown_table=~col("source_table").isin(
            [entity.topic for entity in SOURCE_ENTITIES]
        ),
        unknown_op=~col("op").isin(*OPS),
        missing_row=row_image.isNull(),
        null_key=any_of(
            is_key_field(name) & row_image[name].isNull() for name in KEY_FIELDS
        ),
    )
    fields = {
        name: when(
            is_key_field(name) | (is_table_field(name) & ~is_delete), row_image[name]
        )
        for name in SOURCE_FIELDS
    }
    return (
        events_df.withColumn("_image", image_expr)
        .withColumns({"reason": reason, "is_delete": is_delete, **fields})
        .drop("_image")
    )


def filter_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed events that passed validation."""
    return parsed_df.where(col("reason").isNull())


def to_entity_log(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's valid events as a changelog."""
    events_df = filter_valid_events(parsed_df).where(
        col("source_table") == entity.topic
    )
    return events_df.select(*entity.fields, "seq", "ts", "is_delete")
