"""Weighted source mixing by hash-based sampling, using only built-in Spark functions.

Each document gets a sampling hash of its id (the ``ticket`` column). A source's target is met by full epochs over
the source, plus the documents whose hash is below a threshold. The threshold comes from a histogram of word counts
bucketed by the leading hash bits; only the boundary bucket, where the budget is exhausted, is refined by further
bits. Documents are never sorted, and skew does not inflate the shuffle: a source with a third of all rows emits no
more histogram rows per task than any other.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnan,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tabrisk.llm.corpus import WORD_PATTERN
from tabrisk.llm.hot_keys import lookup_join
from tabrisk.runtime import Workspace, with_join_hint, create_small_df, staged

BITS_PER_LEVEL = 10

_SAMPLE_HASH_BITS = 60
_BUDGET_KEYS = ["stratum", "share"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last.

    Sources are numbered per range partition, so this scales to high-cardinality sources such as web hostnames.
    """
    sort_order = asc_nulls_last("source")
    sources_df = docs.select("source").distinct().repartitionByRange(sort_order)
    sources_df = staged(sources_df.withColumn("range_no", spark_partition_id()))
    partition_sizes = dict(sorted(sources_df.groupBy("range_no").count().collect()))
    offsets = zip(
        partition_sizes, itertools.accumulate(partition_sizes.values(), initial=0)
    )
    offsets_df = with_join_hint(
        create_small_df(docs.sparkSession, offsets, "range_no int, start long"),
        len(partition_sizes),
    )
    source_idx = (
        col("start")
        + row_number().over(Window.partitionBy("range_no").orderBy(sort_order))
        - 1
    )
    weight = lit([float(value) for value in cycle])[source_idx % len(cycle)]
    return sources_df.join(offsets_df, "range_no").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute ``source_size``, ``target`` and sampling parameters per ``source`` and ``share`` of the total word count.

    The budget is allocated in proportion to ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. Null is
    treated as a regular source, and a source without a positive weight gets a target of 0. Samples are nested: a
    larger share includes everything in a smaller one. The sampled word count differs from the target by at most
    half the size of one document, or of one group of rows with the same id and sampling hash.
    """
    if max_epochs < 1 or not shares or min(shares) < 0:
        raise ValueError(
            "A mix needs at least one epoch, and shares that are not negative."
        )
    with Workspace(docs.sparkSession, "mix") as workspace:
        doc_sizes_df = workspace.stage(
            docs.select(
                _stratum_key(),
                _word_count().alias("size"),
                _sample_hash(lit(seed)).alias("ticket"),
            )
        )
        sources_df = workspace.stage(
            _weighted_sources(doc_sizes_df, weights, max_epochs)
        )
        targets_df = workspace.stage(_compute_targets(sources_df, shares))
        n_budgets = targets_df.count()
        boundaries_df = targets_df.filter("left > 0").select(
            *_BUDGET_KEYS, "left", lit(0).cast("long").alias("bucket")
        )
        for shift in range(_SAMPLE_HASH_BITS, 0, -BITS_PER_LEVEL):
            active_buckets_df = boundaries_df.select(*_BUDGET_KEYS, "left", "bucket")
            candidates_df = lookup_join(
                doc_sizes_df.filter("size > 0"),
                active_buckets_df,
                n_budgets,
                sources_df.select("stratum", "n_docs"),
            )
            boundaries_df = workspace.stage(
                _refine_boundary_buckets(candidates_df, shift)
            )
            if boundaries_df.filter("first_ticket < last_ticket").isEmpty():
                break
        include_boundary_doc = (2 * col("left") >= col("size")).cast("long")
        thresholds_df = boundaries_df.select(
            *_BUDGET_KEYS,
            (col("first_ticket") + include_boundary_doc).alias("threshold"),
        )
        plan = targets_df.join(
            with_join_hint(thresholds_df, n_budgets), _BUDGET_KEYS, "left"
        ).fillna(0, "threshold")
        output_cols = [
            "stratum.source",
            "share",
            "n_docs",
            "source_size",
            "target",
            "epochs",
            "threshold",
        ]
        return workspace.keep(plan.select(*output_cols, lit(seed).alias("seed")))


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a mix plan, adding ``size``, ``source_size``, ``target`` and ``copies`` per document and ``share``.

    Null or blank text has size 0 and gets 0 copies. Sources missing from the plan also get 0 copies. Duplicate rows
    each count and get the same number of copies. Rows with a null id are sampled by a hash of their text. Other
    columns pass through; existing columns with an output name are overwritten. Empty input returns no rows.
    """
    budgets_df = plan.select(_stratum_key(), struct("*").alias("budget"))
    keyed_df = docs.select(
        struct("*").alias("doc"),
        "doc_id",
        "text",
        _stratum_key(),
        _word_count().alias("size"),
    )
    copies = col("budget.epochs") + (
        _sample_hash(col("budget.seed")) < col("budget.threshold")
    ).cast("int")
    new_columns = {
        "share": col("budget.share"),
        "size": col("size"),
        "source_size": col("budget.source_size"),
        "target": col("budget.target"),
        "copies": coalesce(when(col("text").rlike(WORD_PATTERN), copies), lit(0)),
    }
    doc = col("doc")
    for name, value in new_columns.items():
        doc = doc.withField(name, value)
    joined_df = lookup_join(
        keyed_df,
        budgets_df,
        plan.count(),
        plan.select(_stratum_key(), "n_docs").distinct(),
        "left",
    )
    return joined_df.select(doc.alias("doc")).select("doc.*")


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each output row of ``mix_sources`` ``copies`` times, numbering the copies in ``copy_no``."""
    return mixed_df.filter("copies > 0").withColumn(
        "copy_no", explode(sequence(lit(1), "copies"))
    )


def _stratum_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def _sample_hash(seed: Column) -> Column:
    hash_key = coalesce(col("doc_id").cast("string"), "text")
    return shiftrightunsigned(xxhash64(seed, hash_key), 64 - _SAMPLE_HASH_BITS)


def _weighted_sources(
    doc_sizes_df: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Return each source's ``n_docs``, ``source_size``, target ``cap`` and ``weight`` (null unless positive)."""
    weights_by_source = weights.filter((col("weight") > 0) & ~isnan("weight")).groupBy(
        _stratum_key()
    )
    return (
        doc_sizes_df.groupBy("stratum")
        .agg(count("*").alias("n_docs"), F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("cap", col("source_size") * max_epochs)
    )


def _solve_words_per_weight(sources_df: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight at which the capped source targets sum to ``share`` of all words.

    Each iteration redistributes the budget left over by capped sources among the uncapped ones. This is Newton's
    method on a concave function, so it converges in a few aggregations regardless of the number of sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        capped_size = when(is_capped, col("cap")).otherwise(0)
        uncapped_weight = when(~is_capped, col("weight"))
        total_words, capped_words, remaining_weight = sources_df.agg(
            F.sum("source_size"), F.sum(capped_size), F.sum(uncapped_weight)
        ).first()
        if (
            not remaining_weight
            or (
                next_estimate := (share * total_words - capped_words) / remaining_weight
            )
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _compute_targets(sources_df: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Compute the target per source and share, split into full ``epochs`` and a remainder to sample (``left``)."""
    share_levels = [
        struct(
            lit(share).alias("share"),
            lit(_solve_words_per_weight(sources_df, share)).alias("level"),
        )
        for share in sorted(set(map(float, shares)))
    ]
    weight = coalesce("weight", lit(0.0))
    target = least(col("cap").cast("double"), weight * col("level"))
    budgets_df = sources_df.select("*", inline(array(*share_levels)))
    return budgets_df.withColumn("target", target).selectExpr(
        *_BUDGET_KEYS,
        "n_docs",
        "source_size",
        "target",
        "int(bigint(round(target)) div greatest(source_size, 1)) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS left",
    )


def _refine_boundary_buckets(candidates_df: DataFrame, shift: int) -> DataFrame:
    """Split each boundary ``bucket`` on the next hash bits and keep the sub-bucket that exhausts the ``left`` budget."""
    in_bucket_df = candidates_df.filter(shiftright("ticket", shift) == col("bucket"))
    sub_bucket = shiftright("ticket", max(shift - BITS_PER_LEVEL, 0)).alias("bucket")
    histogram_df = in_bucket_df.groupBy(*_BUDGET_KEYS, "left", sub_bucket).agg(
        F.sum("size").alias("size"),
        F.min("ticket").alias("first_ticket"),
        F.max("ticket").alias("last_ticket"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(*_BUDGET_KEYS).orderBy("bucket")
    ) - col("size")
    return histogram_df.withColumn("left", col("left") - preceding_size).filter(
        "left >= 0 AND left < size"
    )
