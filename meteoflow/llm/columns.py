"""Column names for a step's own use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(table: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the table has it in any letter case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among `ids` (one column), with all their columns; rows without a doc_id stay."""
    name = free_name(documents, "gone")
    gone = ids.toDF(name).distinct()
    return documents.join(gone, documents["doc_id"].cast("long") == gone[name], "left_anti")
