"""Track processed calls so that applying a batch is idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tallyhouse.operators.combine import union_by_name
from tallyhouse.sources.store import Store, Table


@dataclass(frozen=True)
class CallRegister:
    """Tracks processed calls in two tables: accepted, and rejected with a ``reason``."""

    name: str
    id_column: str
    schema: str

    @property
    def accepted(self) -> Table:
        return Table(f"accepted_{self.name}", self.schema)

    @property
    def rejected(self) -> Table:
        return Table(f"rejected_{self.name}", f"{self.schema}, reason string")

    def unseen(self, store: Store, calls: DataFrame) -> DataFrame:
        """Deduplicate calls and exclude those already accepted or rejected."""
        processed = union_by_name(store.read(self.accepted), store.read(self.rejected))
        return calls.distinct().join(
            processed.select(self.id_column), self.id_column, "left_anti"
        )

    def entries(self, validated: DataFrame) -> dict[Table, DataFrame]:
        """Split validated calls by target table. A null ``reason`` means the call is accepted."""
        is_accepted = isnull("reason")
        return {
            self.accepted: validated.where(is_accepted),
            self.rejected: validated.where(~is_accepted),
        }
