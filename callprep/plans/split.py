"""Exact-size test set stratified by tool, and the remaining train pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session
from ..operators import allocation as A
from ..operators import sampling as S
from ..operators.joins import join_bounded
from ..operators.labels import DEFAULT_TOOL_KEY, with_label
from ..operators.near_requests import near_equal_groups
from ..operators.stats import TEST, TRAIN_POOL
from ..sources.readers import check_columns

DEFAULT_TEST_SIZE = 2000
GROUP_STAGE = "groups"
GROWN_STAGE = "grown"
NEW = "new"

# The record ids of a raw snapshot that cannot serve as row identity.
DUPLICATE_RECORD_IDS_SQL = """
SELECT record_id, count(*) AS n
FROM fc_records
GROUP BY record_id
HAVING count(*) > 1 OR record_id IS NULL
"""


def duplicate_ids(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """``(id, n)`` for ids that occur more than once; a NULL id is one row too."""
    return (
        df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") > 1) | F.col(id_col).isNull())
    )


def ensure_unique_ids(df: DataFrame, id_col: str = "record_id") -> None:
    """Fail when ids are NULL or repeated: they are the row identity of sampling."""
    bad = duplicate_ids(df, id_col).limit(5).collect()
    if bad:
        raise ValueError(f"{id_col} must be unique and non-null; offending ids: {[r[0] for r in bad]}")


def label_keys(labelled: DataFrame, id_col: str = "record_id", label: str = "label") -> DataFrame:
    """The narrow ``(id, label)`` table that every counting and drawing pass reads.

    It is written once to the session's checkpoint folder, so gold calls are
    parsed a single time however many passes follow, and a lost executor
    re-reads the written copy instead of re-parsing the source.
    """
    session.ensure_checkpoint_dir(labelled.sparkSession)
    return labelled.select(id_col, label).checkpoint(eager=True)


def checked_total(keys: DataFrame, id_col: str = "record_id") -> int:
    """Row count of ``keys``, failing when ids are NULL or repeated (one pass).

    Rows per id are counted once; their sum is the total, and their maximum
    and the NULL group tell whether ids can serve as row identity.
    """
    per_id = keys.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    stats = per_id.agg(
        F.sum("n").alias("rows"), F.max("n").alias("most"), F.count_if(F.col(id_col).isNull()).alias("nulls")
    ).first()
    if (stats["most"] or 0) > 1 or stats["nulls"]:
        ensure_unique_ids(keys, id_col)
    return int(stats["rows"] or 0)


def stratified_sample(labelled: DataFrame, k: int, seed: int = S.DEFAULT_SEED, label: str = "label",
                      id_col: str = "record_id", stage: str = S.SPLIT_STAGE) -> DataFrame:
    """``(id, label, rank)`` of exactly each label's quota of ``k`` rows.

    Quotas come from :func:`allocate_quotas`; each label's rows are drawn as
    the first ``quota`` of its seeded order, so every subset of that size is
    equally likely and the draw depends only on ``seed`` and the ids.
    """
    keys = label_keys(labelled, id_col, label)
    counts = A.label_counts(keys, label)
    quotas = A.allocate_quotas(counts, k, label)
    limits = quotas.select(label, "n", F.col("quota").alias("limit")).checkpoint(eager=True)
    return S.draw_prefixes(keys, limits, label, id_col, seed, stage, max_total=k)


def split_labels(records: DataFrame, test_size: int = DEFAULT_TEST_SIZE, seed: int = S.DEFAULT_SEED,
                 id_col: str = "record_id") -> DataFrame:
    """``id, label, split`` of the same split as :func:`train_test_split`, for counting.

    Only ids and labels are moved, never the records' texts.
    """
    check_columns(records)
    keys, test_ids = _draw_test(with_label(records), test_size, seed, id_col, "label", True)
    return _with_split(keys, test_ids, id_col, test_size)


def train_test_split(records: DataFrame, test_size: int = DEFAULT_TEST_SIZE, seed: int = S.DEFAULT_SEED,
                     tool_key: str = DEFAULT_TOOL_KEY, id_col: str = "record_id",
                     label: str = "label", check_ids: bool = True) -> DataFrame:
    """Every record with its ``label`` and ``split`` (``test`` or ``train_pool``).

    Requires ``query``, ``tools`` and ``gold_call``; fails unless
    ``0 < test_size < rows`` and, with ``check_ids``, unless ids are unique.
    Identical records under different ids are not deduplicated.
    """
    check_columns(records)
    labelled = with_label(records, tool_key=tool_key, out=label)
    _, test_ids = _draw_test(labelled, test_size, seed, id_col, label, check_ids)
    return _with_split(labelled, test_ids, id_col, test_size)


def _draw_test(labelled: DataFrame, test_size: int, seed: int, id_col: str, label: str,
               check_ids: bool) -> tuple[DataFrame, DataFrame]:
    """The ``(id, label)`` table of all records and the ids drawn into the test set."""
    keys = label_keys(labelled, id_col, label)
    counts = A.label_counts(keys, label)
    total = checked_total(keys, id_col) if check_ids else A.total_rows(counts)
    if not 0 < test_size < total:
        raise ValueError(f"test size must be in (0, {total}), got {test_size}")
    quotas = A.allocate_quotas(counts, test_size, label, total=total)
    limits = quotas.select(label, "n", F.col("quota").alias("limit")).checkpoint(eager=True)
    drawn = S.draw_prefixes(keys, limits, label, id_col, seed, S.SPLIT_STAGE, max_total=test_size)
    return keys, drawn.select(id_col, F.lit(TEST).alias("split"))


def _with_split(rows: DataFrame, test_ids: DataFrame, id_col: str, test_size: int) -> DataFrame:
    return join_bounded(rows, test_ids, id_col, "left", test_size).withColumn(
        "split", F.coalesce(F.col("split"), F.lit(TRAIN_POOL))
    )


def train_pool(split: DataFrame) -> DataFrame:
    """Records not drawn into the test set (matched by id only)."""
    return split.filter(F.col("split") == TRAIN_POOL).drop("split")


def draw_groups(groups: DataFrame, quotas: DataFrame, seed: int = S.DEFAULT_SEED, label: str = "label",
                groups_per_bucket: int = S.ROWS_PER_BUCKET) -> DataFrame:
    """The ``group_id`` of whole groups whose rows come nearest to each label's quota.

    ``groups`` holds ``group_id``, ``label`` and ``size``, ``quotas`` holds ``label`` and
    ``quota``.  Groups are taken in seeded order; the one that crosses the quota is taken
    if that ends nearer to it, so a label misses its quota by at most half a group.
    Labels with many groups are added up in buckets of that order.
    """
    order = S.order_hash(seed, GROUP_STAGE, "group_id")
    placed = groups.withColumn("_h", order).withColumn("_u", S.uniform_of(F.col("_h")))
    buckets = groups.groupBy(label).agg(F.ceil(F.count(F.lit(1)) / F.lit(groups_per_bucket)).alias("_buckets"))
    placed = placed.join(buckets, label).withColumn("_bucket", F.floor(F.col("_u") * F.col("_buckets")))
    earlier = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(label, "_bucket").agg(F.sum("size").alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows"))
    within = Window.partitionBy(label, "_bucket").orderBy("_h", "group_id").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_offset") + F.col("_upto") - F.col("size")
    return (placed.withColumn("_upto", F.sum("size").over(within)).join(offsets, [label, "_bucket"]).join(quotas, label)
            .where((F.col("quota") - before) * 2 > F.col("size")).select("group_id"))


def leak_free_split(records: DataFrame, test_size: int = DEFAULT_TEST_SIZE, seed: int = S.DEFAULT_SEED,
                    id_col: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """A stratified split that keeps near-equal requests on one side.

    Returns ``(id, label, group_id, split)`` of every record, and how far each label's
    test rows are from its quota: ``(label, quota, test_rows, distance)``.  A group
    counts under its most frequent label; quotas share ``test_size`` by the rows of the
    groups under each label.  Fails unless there are more than ``test_size`` records.
    """
    check_columns(records)
    labels = session.stored(with_label(records).select(id_col, "label", "query"))
    total = labels.count()
    if not 0 < test_size < total:
        raise ValueError(f"test size must be in (0, {total}), got {test_size}")
    rows = session.stored(labels.drop("query").join(near_equal_groups(labels, id_col), id_col))
    groups = session.stored(
        rows.groupBy("group_id", "label").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("group_id").agg(F.sum("n").alias("size"), F.min_by("label", F.struct(-F.col("n"), "label")).alias("label")))
    counts = groups.groupBy("label").agg(F.sum("size").alias("n"))
    quotas = A.allocate_quotas(counts, test_size, total=total).checkpoint()
    taken = session.stored(draw_groups(groups, quotas.select("label", "quota"), seed))
    split = rows.join(taken.withColumn("split", F.lit(TEST)), "group_id", "left").select(
        id_col, "label", "group_id", F.coalesce("split", F.lit(TRAIN_POOL)).alias("split"))
    drawn = groups.join(taken, "group_id").groupBy("label").agg(F.sum("size").alias("test_rows"))
    distances = quotas.join(drawn, "label", "left").select(
        "label", "quota", F.coalesce("test_rows", F.lit(0)).alias("test_rows")).withColumn("distance", F.col("test_rows") - F.col("quota"))
    return split, distances


def grown_split(labels: DataFrame, earlier: DataFrame, test_size: int = DEFAULT_TEST_SIZE, seed: int = S.DEFAULT_SEED,
                id_col: str = "record_id") -> DataFrame:
    """``(id, label, was, split)``: a split carried over to a snapshot that has grown.

    ``labels`` holds ``id`` and ``label`` of all records, ``earlier`` holds ``id`` and ``split`` of
    those already split; the others are ``new``.  Quotas are drawn up afresh for all records.  Each
    label fills its quota from its earlier test records, then from new ones, and only then from the
    earlier train pool, so no more records change sides than the quotas require.  Which records of
    a kind are taken depends on ``seed`` and their ids alone.
    """
    rows = session.stored(labels.select(id_col, "label").join(earlier.select(id_col, F.col("split").alias("was")), id_col, "left")
                          .withColumn("was", F.coalesce("was", F.lit(NEW))))
    kinds = rows.groupBy("label", "was").agg(F.count(F.lit(1)).alias("n"))
    quotas = A.allocate_quotas(kinds.groupBy("label").agg(F.sum("n").alias("n")), test_size).select("label", "quota")
    turn = F.array_position(F.array(*[F.lit(was) for was in (TEST, NEW, TRAIN_POOL)]), F.col("was"))
    before = Window.partitionBy("label").orderBy(turn).rowsBetween(Window.unboundedPreceding, -1)
    open_places = F.col("quota") - F.coalesce(F.sum("n").over(before), F.lit(0))
    # a label and what its records were make one class to draw from
    of_kind = F.concat("was", F.lit(":"), "label").alias("kind")
    limits = kinds.join(quotas, "label").select(
        of_kind, "n", F.greatest(F.lit(0), F.least("n", open_places)).alias("limit")).checkpoint()
    drawn = S.draw_prefixes(rows.select(id_col, of_kind), limits, "kind", id_col, seed, GROWN_STAGE, max_total=test_size)
    return _with_split(rows, drawn.select(id_col, F.lit(TEST).alias("split")), id_col, test_size)
