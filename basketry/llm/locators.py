"""Where each row of a table lies: its file and its position there."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

LOCATOR = "struct<file:string,row:bigint>"
#: Steps of a plan that pass on each row of a file at most once.
ROW_BY_ROW = {"LogicalRelation", "SubqueryAlias", "Project", "Filter"}


def reads_rows_once(docs: DataFrame) -> bool:
    """Whether each row of ``docs`` is a row of its own in the files, and the same one each time it is read.

    Exploded or joined rows can share a row of a file, and a random choice
    differs from one reading to the next.
    """
    plan = docs._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ROW_BY_ROW:
        if plan.children().isEmpty():
            return True
        plan = plan.children().head()
    return False


def with_locator(docs: DataFrame, name: str = "locator") -> tuple[DataFrame, DataFrame]:
    """``docs`` as files hold it, and the same with each row's file and row number.

    Rows that do not come straight from files are written to a table first.
    """

    def placed(docs: DataFrame) -> DataFrame:
        # Found even if the documents have a column of the same name.
        known = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(known["file_path"].alias("file"), known["row_index"].alias("row")))

    if reads_rows_once(docs):
        try:
            return docs, placed(docs)
        except AnalysisException:
            pass
    docs = materialize(docs, "located-documents")
    return docs, placed(docs)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that no column of ``docs`` has in any case."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
