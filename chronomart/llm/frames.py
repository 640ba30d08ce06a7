"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronomart.llm.words import iter_text_slices, valid_utf8_text
from chronomart.operators.skew import SALTS_PER_PARTITION, shuffle_partitions

# Maps an array of non-null texts to named columns, each with one value per text.
TextKernel = Callable[[pa.Array], Mapping[str, Sequence]]


def document_key(*extra_columns: str) -> Column:
    """Build a composite document key from the id and a hash of the text and ``extra_columns``.

    The key sorts by id, is never null, and distinguishes different texts that share an id.
    """
    return F.struct(
        F.col("doc_id"), F.xxhash64("text", *extra_columns).alias("digest")
    ).alias("document")


def apply_text_kernel(
    docs: DataFrame, kernel: TextKernel, output_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each full text and add the columns declared in ``output_ddl``, without a shuffle."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield pa.RecordBatch.from_pydict(
                    kernel(texts), arrow_schema
                ).to_struct_array()

    result_col = unused_column_name(docs)
    result_df = docs.withColumn(
        result_col, F.arrow_udf(run_kernel, schema)(valid_utf8_text())
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def join_results(
    docs: DataFrame, results: DataFrame, how: str, key: Column, once: bool = False
) -> DataFrame:
    """Join ``results``, whose ``document`` column holds ``key``, back to the documents.

    If ``once`` is set, documents are deduplicated by key; duplicates are dropped before the shuffle.
    """
    key_col = unused_column_name(docs, results)
    result_cols = [column for column in results.columns if column != "document"]
    # Match the results' key type exactly, or the join would cast the key and shuffle the texts a second time.
    keyed_df = docs.withColumn(
        key_col, key.cast(results.schema["document"].dataType)
    ).drop(*result_cols)
    if once:
        row_number_col = unused_column_name(keyed_df)
        ranked_df = keyed_df.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        keyed_df = ranked_df.where(F.col(row_number_col) == 1).drop(row_number_col)
    # Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return keyed_df.join(
        results.withColumnRenamed("document", key_col).hint("shuffle_hash"),
        key_col,
        how,
    ).drop(key_col)


def add_cumulative_offsets(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    size: Column,
) -> DataFrame:
    """Add a ``position`` column: the cumulative ``size`` of the preceding rows in the same group.

    ``group_col`` must not be null. Each group is ordered by ``bucket`` and then by ``order_by``. Buckets
    are summed in separate tasks and only their totals are combined, so a group may be of any size.
    """

    def sum_preceding(value: Column, window) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    bucketed_df = df.withColumn("_stripe", bucket)
    bucket_totals = bucketed_df.groupBy(group_col, "_stripe").agg(
        F.sum(size).alias("_base")
    )
    bucket_offsets = bucket_totals.withColumn(
        "_base",
        sum_preceding(F.col("_base"), Window.partitionBy(group_col).orderBy("_stripe")),
    )
    local_offset = sum_preceding(
        size, Window.partitionBy(group_col, "_stripe").orderBy(*order_by)
    )
    result_df = bucketed_df.join(bucket_offsets, [group_col, "_stripe"]).withColumn(
        "position", F.col("_base") + local_offset
    )
    return result_df.drop("_stripe", "_base")


def hash_range_bucket(spark: SparkSession, digest: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits, giving a few order-preserving buckets per shuffle partition."""
    return F.shiftright(
        digest, 64 - (SALTS_PER_PARTITION * shuffle_partitions(spark)).bit_length()
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column of the given DataFrames."""
    return "_" * (1 + max(len(name) for df in dfs for name in df.columns))
