"""Half-open ranges of bytes or lines within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.corpus import join_texts

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `stop`) rows into a sorted `spans` array per `doc`."""
    doc_window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    islands = flagged_spans.withColumn(
        "start", F.max(F.when(F.col("opens"), F.col("start"))).over(doc_window)
    )
    merged_spans = islands.groupBy("doc", "start").agg(F.max("stop").alias("stop"))
    return merged_spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def attach(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join `spans` on `doc`, defaulting to an empty array for unmatched rows."""
    joined_df = join_texts(df, spans, "left")
    return joined_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the possibly empty ranges in [0, `length`) not covered by sorted, disjoint spans."""
    return F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], length),
        lambda start, stop: F.struct(
            start.alias("start"), (stop - start).alias("length")
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
