"""Operators over the history exports: merging, validation and audits.

Each fetch of a game exports its whole history, so one (appid, month) appears
once per fetch and the hottest game holds a large share of all rows. Every
operator here therefore reduces with mergeable aggregates (``min_by``, counts,
sketches) that Spark combines map-side before the shuffle. Where the order of
versions is the result (:func:`history_revisions`), versions are sorted within
fetch-time buckets, so no task holds all versions of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import labels
from trendline.sources.schemas import HISTORY_COLUMNS


def newest_version_key() -> Column:
    """Ordering key whose minimum is the winning version of a month.

    Latest ``fetched_at`` first, then larger ``run_id``, larger
    ``avg_players`` and larger ``peak_players`` (NULL lowest), then the
    smaller ``game_name`` (NULL last). Bitwise NOT reverses the order of a
    long without overflow.
    """
    avg = F.col("avg_players")
    peak = F.col("peak_players")
    return F.struct(
        F.bitwise_not(F.unix_micros("fetched_at")).alias("k_fetched"),
        F.bitwise_not("run_id").alias("k_run"),
        avg.isNull().alias("k_avg_null"),
        (~F.isnan(avg)).alias("k_avg_nan"),
        (-avg).alias("k_avg"),
        peak.isNull().alias("k_peak_null"),
        F.bitwise_not(peak).alias("k_peak"),
        F.col("game_name").isNull().alias("k_name_null"),
        F.col("game_name").alias("k_name"),
    )


def newest_per_key(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keep the winning version per ``keys`` by :func:`newest_version_key`.

    ``min_by`` is a mergeable aggregate, so each map task keeps one candidate
    per key before the shuffle: a hot key costs one row per task, not one row
    per fetch.
    """
    winner = F.min_by(F.struct(*[F.col(c) for c in columns]), newest_version_key())
    return rows.groupBy(*keys).agg(winner.alias("w")).select("w.*")


def current_history(exports: DataFrame) -> DataFrame:
    """One row per (appid, month label): the most recently fetched version."""
    return newest_per_key(exports.where(F.col("month").isNotNull()),
                          ["appid", "month"], HISTORY_COLUMNS)


def merge_into_current(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` into a stored current history.

    The merge is idempotent: replaying rows that were already merged changes
    nothing, and an older version never replaces a newer one.
    """
    return current_history(current.select(*HISTORY_COLUMNS).unionByName(new_rows.select(*HISTORY_COLUMNS)))


def live_players(exports: DataFrame) -> DataFrame:
    """Per appid, the newest 'Last 30 Days' figures."""
    rows = exports.where(F.col("month") == F.lit(labels.LAST_30_DAYS))
    return newest_per_key(rows, ["appid"],
                          ["appid", "game_name", "avg_players", "peak_players", "fetched_at"])


def quarantine_reasons(df: DataFrame) -> Column:
    """Sorted array of every validation failure of an export row (empty when valid)."""
    avg = F.col("avg_players")
    peak = F.col("peak_players")
    name = F.col("game_name")
    checks = [
        ("bad_month", ~labels.label_is_valid(F.col("month"))),
        ("missing_average", avg.isNull() | F.isnan(avg)),
        ("missing_name", name.isNull() | (F.regexp_replace(name, r"\s", "") == F.lit(""))),
        ("missing_peak", peak.isNull()),
        ("negative_count", F.coalesce(avg < 0, F.lit(False)) | F.coalesce(peak < 0, F.lit(False))),
    ]
    # Names above are already in sorted order, so filtering keeps the array sorted.
    return F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]),
        lambda r: r.isNotNull(),
    )


def validate_exports(exports: DataFrame) -> DataFrame:
    """Every export row with its ``reasons`` array; accepted rows have an empty one."""
    return exports.select(*HISTORY_COLUMNS, quarantine_reasons(exports).alias("reasons"))


def export_quarantine(exports: DataFrame) -> DataFrame:
    """Rows unusable for loading, each with every reason that applies."""
    return validate_exports(exports).where(F.size("reasons") > 0)


def accepted_exports(exports: DataFrame) -> DataFrame:
    """Rows passing every check; together with the quarantine they equal the input."""
    return validate_exports(exports).where(F.size("reasons") == 0).drop("reasons")


def duplicate_export_rows(exports: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return (exports.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def history_revisions(exports: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Versions of a month whose figures differ from the version just before.

    Versions are the distinct rows of one (appid, month), ordered by
    ``fetched_at``, ``run_id``, ``avg_players``, ``peak_players`` with NULL
    first. A popular game is fetched so often that all versions of one of its
    months would not fit one task, so versions are split into buckets of
    ``bucket_seconds`` of fetch time: lags are taken within a bucket, and the
    first version of a bucket is compared with the last version of the
    previous bucket, found from a per-bucket summary of one row each. Both read
    the same shuffled rows. Repeated rows follow each other and never differ.
    """
    order = ["fetched_at", "run_id", "avg_players", "peak_players"]
    versions = (exports.where(F.col("month").isNotNull())
                .select("appid", "month", *order, F.floor(F.unix_micros("fetched_at") / F.lit(bucket_seconds * 1_000_000))
                        .alias("bucket"))
                .repartition("appid", "month", "bucket"))
    in_bucket = Window.partitionBy("appid", "month", "bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = versions.select("appid", "month", F.struct(*order).alias("version"),
                            F.lag(F.struct(*order)).over(in_bucket).alias("prev"))
    ends = versions.groupBy("appid", "month", "bucket").agg(
        F.min(F.struct(*order)).alias("version"), F.max(F.struct(*order)).alias("last"))
    firsts = ends.select("appid", "month", "version", F.lag("last").over(
        Window.partitionBy("appid", "month").orderBy("bucket")).alias("prev"))
    changed = ~F.col("version.avg_players").eqNullSafe(F.col("prev.avg_players")) | \
        ~F.col("version.peak_players").eqNullSafe(F.col("prev.peak_players"))
    return firsts.unionByName(inner).where(F.col("prev").isNotNull() & changed).select(
        "appid", "month", "version.run_id", "version.fetched_at",
        F.col("prev.avg_players").alias("prev_avg_players"), "version.avg_players",
        F.col("prev.peak_players").alias("prev_peak_players"), "version.peak_players")


def export_run_summary(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Per exporting crawl run: rows, distinct rows, games, fetch range, limit, stopped."""
    per_run = exports.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    distinct_rows = (exports.select(*HISTORY_COLUMNS).distinct()
                     .groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_rows")))
    games = (exports.select("run_id", "appid").distinct()
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("games")))
    exporting = runs.where(F.col("export_file").isNotNull()).select(
        "run_id", "export_file", "game_limit", F.col("finished_at").isNull().alias("stopped"))
    out = (exporting.join(per_run, "run_id", "left")
           .join(distinct_rows, "run_id", "left")
           .join(games, "run_id", "left"))
    return out.select(
        "run_id", "export_file", "game_limit", "stopped",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
        "first_fetched_at", "last_fetched_at")


def renamed_games(exports: DataFrame) -> DataFrame:
    """Ids seen under two or more exact names, one row per (appid, name)."""
    per_name = exports.where(F.col("game_name").isNotNull()).groupBy("appid", "game_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    multi = (per_name.groupBy("appid").agg(F.count(F.lit(1)).alias("names"))
             .where(F.col("names") >= 2).select("appid"))
    return per_name.join(multi, "appid", "left_semi")


def shared_names(exports: DataFrame) -> DataFrame:
    """Names used by two or more ids, with the sorted ids."""
    pairs = exports.where(F.col("game_name").isNotNull()).select("game_name", "appid").distinct()
    return (pairs.groupBy("game_name")
            .agg(F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("appid")).alias("appids"))
            .where(F.col("ids") >= 2))


def records_per_game(exports: DataFrame) -> DataFrame:
    """Exported rows per non-NULL game name, repeats included."""
    return (exports.where(F.col("game_name").isNotNull())
            .groupBy("game_name").agg(F.count(F.lit(1)).alias("records")))


def top_games_by_records(exports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names with the most rows; ties by binary name order."""
    w = Window.orderBy(F.col("records").desc(), F.col("game_name").asc())
    top = records_per_game(exports).orderBy(F.col("records").desc(), F.col("game_name").asc()).limit(n)
    # The window runs over at most n rows left by the top-k sort.
    return top.select(F.row_number().over(w).alias("place"), "game_name", "records")


def distinct_games(exports: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL names and of distinct ids.

    Each count is a distinct-then-count over one column, so the shuffle moves
    only distinct values after map-side deduplication.
    """
    names = exports.where(F.col("game_name").isNotNull()).select("game_name").distinct() \
        .agg(F.count(F.lit(1)).alias("names"))
    ids = exports.select("appid").distinct().agg(F.count(F.lit(1)).alias("ids"))
    return names.crossJoin(ids)


def approx_fetched_games_by_month(exports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct games fetched per UTC calendar month.

    Uses mergeable HLL sketches; at ``lg_config_k=14`` the relative standard
    error is under 1%, and small counts stay in the sketch's exact list mode.
    """
    month = F.trunc(labels.utc_date("fetched_at"), "month")
    return (exports.groupBy(month.alias("fetch_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("appid", lg_config_k)).alias("games")))


def month_label_dates(exports: DataFrame) -> DataFrame:
    """Each distinct label with its strict date and row count."""
    counts = exports.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.select("month", labels.label_to_date("month").alias("date"), "row_count")


def month_label_parts(exports: DataFrame, as_of) -> DataFrame:
    """Each distinct label with its lenient (year, month_num)."""
    distinct = exports.where(F.col("month").isNotNull()).select("month").distinct()
    year, month_num = labels.label_to_parts("month", as_of)
    return distinct.select("month", year.alias("year"), month_num.alias("month_num"))


def label_parse_disagreements(exports: DataFrame, as_of) -> DataFrame:
    """Labels whose strict date and lenient (year, month) disagree."""
    counts = exports.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"))
    year, month_num = labels.label_to_parts("month", as_of)
    parsed = counts.select("month", labels.label_to_date("month").alias("date"),
                           year.alias("year"), month_num.alias("month_num"), "row_count")
    same = F.year("date").eqNullSafe(F.col("year")) & F.month("date").eqNullSafe(F.col("month_num"))
    return parsed.where(~same)


def watchlist_history(watchlist: DataFrame, current: DataFrame) -> DataFrame:
    """Current history of watched games, matched by exact name.

    The watchlist is a small fixed-size table; Spark broadcasts it on its
    measured size and falls back to a shuffle join otherwise.
    """
    return (watchlist.select("entry_id", "game_name")
            .join(current.where(F.col("game_name").isNotNull()), "game_name", "inner")
            .select("entry_id", "game_name", "appid", "month", "avg_players",
                    "peak_players", "fetched_at"))


def approx_player_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of monthly averages per game name.

    ``percentile_approx`` keeps a bounded mergeable summary per group, with a
    rank error of at most n / ``accuracy``.
    """
    rows = current.where(F.col("game_name").isNotNull() & F.col("avg_players").isNotNull()
                         & ~F.isnan("avg_players"))
    q = F.percentile_approx("avg_players", [0.5, 0.9], accuracy)
    return (rows.groupBy("game_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("game_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
