"""Export delimited files and nested JSON documents for end users and web pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.text import to_folder_name
from vergence.operators.totals import union_by_name
from vergence.sources.delimited import READ_OPTIONS, WRITE_OPTIONS
from vergence.storage.schema import nan_to_null
from vergence.storage.versions import VersionedOutput

SEPARATORS = {"csv": ",", "tsv": "\t"}


def export_delimited(
    df: DataFrame,
    output: VersionedOutput,
    headers: Mapping[str, str],
    per: str,
    separator: str = ",",
) -> DataFrame:
    """Publish ``df`` as delimited UTF-8 files partitioned by ``per``; return the rows read back.

    ``headers`` maps the exported columns, in order, to their display names. If ``per`` is not among
    them, the result includes the ``folder`` partition column. Rebalancing writes a small partition
    as one file and splits a large one across tasks.
    """
    columns = [F.col(name).alias(header) for name, header in headers.items()]
    export_df = df.select(*columns, to_folder_name(per).alias("folder")).hint(
        "rebalance", "folder"
    )
    dialect = {"sep": separator, "lineSep": "\n"}
    writer = (
        export_df.write.format("csv")
        .options(**WRITE_OPTIONS, **dialect)
        .partitionBy("folder")
    )
    reader = df.sparkSession.read.schema(export_df.schema).options(
        **READ_OPTIONS, **dialect
    )
    written_df = reader.csv(output.publish(writer), enforceSchema=False).toDF(
        *headers, "folder"
    )
    return written_df.drop("folder") if per in headers else written_df


def nest_sections(
    sections: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Build one document per value of ``keys``, nesting each section's rows as a sorted array.

    Arrays are sorted by the section's columns in order. Each document is a single row, so sections
    must be reports whose size scales with salons and periods, not with the fact tables.
    """
    section_dfs = [
        nan_to_null(df).select(*keys, F.struct(*df.drop(*keys).columns).alias(name))
        for name, df in sections.items()
    ]
    section_arrays = [
        F.sort_array(F.collect_list(name)).alias(name) for name in sections
    ]
    return union_by_name(*section_dfs).groupBy(*keys).agg(*section_arrays)


def export_json(
    documents: DataFrame, output: VersionedOutput, per: str | None = None
) -> DataFrame:
    """Publish each row as a JSON document, optionally partitioned by ``per``.

    Null fields are written so that every document has the same fields. Returns the rows read back.
    """
    writer = documents.write
    if per:
        writer = documents.withColumn("folder", to_folder_name(per)).write.partitionBy(
            "folder"
        )
    version_path = output.publish(
        writer.format("json").option("ignoreNullFields", "false")
    )
    reader = documents.sparkSession.read.schema(documents.schema).option(
        "mode", "FAILFAST"
    )
    return reader.json(version_path).select(*documents.columns)
