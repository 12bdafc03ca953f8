import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.operators import merge
from quire.sources import layers

SCHEMA = "book_id long, title string, lang string, day date, change_id long"


def test_upsert_replaces_whole_rows_and_inserts(spark):
    target = spark.createDataFrame([(1, "old", "Arabic"), (1, "old dup", "English"), (2, "keep", "Arabic"),
                                    (None, "no key", "Arabic")], "book_id long, title string, lang string")
    source = spark.createDataFrame([(1, "new", None), (3, "ins", "English"), (None, "null key", "English")],
                                   "book_id long, title string, lang string")
    got = sorted((tuple(r) for r in merge.upsert(target, source, "book_id").collect()), key=str)
    assert got == sorted([(1, "new", None), (1, "new", None), (2, "keep", "Arabic"), (None, "no key", "Arabic"),
                          (3, "ins", "English"), (None, "null key", "English")], key=str)


def test_upsert_refuses_a_target_row_matching_two_source_rows(spark):
    target = spark.createDataFrame([(1, "a")], "book_id long, title string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "book_id long, title string")
    with pytest.raises(merge.MergeConflictError):
        merge.upsert(target, source, "book_id")


def sequential_replay(spark, target, updates):
    """Brute force: apply each day as its own merge, refusing conflicting days."""
    cols = ["book_id", "title", "lang"]
    cur = target.select(*cols)
    for (day,) in sorted(updates.select("day").distinct().collect()):
        batch = updates.where(F.col("day") == day).select(*cols)
        if merge.multi_match_keys(cur, batch, "book_id").count():
            continue
        cur = spark.createDataFrame(merge.upsert(cur, batch, "book_id", check=False).collect(), cur.schema)
    return sorted((tuple(r) for r in cur.collect()), key=str)


def test_replay_equals_sequential_merges(spark):
    d = [dt.date(2026, 1, i) for i in range(1, 6)]
    target = spark.createDataFrame([(1, "t1", "Arabic"), (2, "t2", "English"), (2, "t2b", "English")],
                                   "book_id long, title string, lang string")
    updates = spark.createDataFrame([
        (1, "u1", "Arabic", d[0], 1), (9, "new9a", "Arabic", d[0], 2), (9, "new9b", "English", d[0], 3),
        (2, "u2", None, d[1], 4), (None, "nk", "Arabic", d[1], 5),
        (9, "x", "Arabic", d[2], 6), (9, "y", "Arabic", d[2], 7),      # refused: 9 now in target twice in batch
        (1, "a", "Arabic", d[3], 8), (1, "b", "Arabic", d[3], 9),      # refused: 1 in target
        (9, "final9", "English", d[4], 10), (7, "n7", "Arabic", d[4], 11), (7, "n7b", "Arabic", d[4], 12),
    ], SCHEMA)
    out = merge.replay_batches(target, updates, "book_id", "day", ["title", "lang"], "change_id")
    assert sorted(out.refused) == [d[2], d[3]]
    got = sorted((tuple(r) for r in out.result.select("book_id", "title", "lang").collect()), key=str)
    assert got == sequential_replay(spark, target, updates)


def test_append_checks_schema_and_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "bronze")
    base = spark.createDataFrame([(1, "a", 2020)], "book_id long, title string, year int")
    layers.overwrite_layer(base, path)
    with pytest.raises(layers.SchemaMismatchError):
        layers.append_checked(spark, base.withColumn("extra_column", F.lit(1)), path)
    with pytest.raises(layers.SchemaMismatchError):
        layers.append_checked(spark, base.withColumn("year", F.lit("2020")), path)
    assert layers.read_layer(spark, path).count() == 1
    layers.append_checked(spark, spark.createDataFrame([(2021, "b", 2)], "year int, title string, book_id long"), path)
    layers.append_checked(spark, spark.createDataFrame([(3,)], "book_id long"), path)
    got = sorted((tuple(r) for r in layers.read_layer(spark, path).collect()), key=str)
    assert got == sorted([(1, "a", 2020), (2, "b", 2021), (3, None, None)], key=str)


def test_merging_twice_equals_merging_once(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")], "book_id long, title string, lang string")
    source = spark.createDataFrame([(2, "B", None), (3, "C", "w"), (None, "m", "v")], "book_id long, title string, lang string")
    once = merge.upsert(target, source, "book_id")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = merge.upsert(once, source.where(F.col("book_id").isNotNull()), "book_id")
    key = lambda r: str(r)
    assert sorted(map(tuple, twice.collect()), key=key) == sorted(map(tuple, once.collect()), key=key)


def test_gold_does_not_depend_on_partitioning(spark, data_dir):
    from quire.plans import lakehouse
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            subs = lakehouse.valid_rows(spark, f"{data_dir}/odd").repartition(int(n) + 2)
            gold = lakehouse.gold_from_silver(lakehouse.silver_from_bronze(lakehouse.bronze_from_valid(subs)))
            results.append(sorted(map(tuple, gold.collect()), key=str))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_refresh_fails_before_publishing_gold_when_bronze_is_empty(spark, data_dir, tmp_path):
    import os

    from quire.operators.lakehouse import LayerCountError
    from quire.plans import lakehouse
    empty = lakehouse.valid_rows(spark, f"{data_dir}/sf0.001").where(F.lit(False))
    with pytest.raises(LayerCountError):
        lakehouse.refresh_layers(spark, empty, str(tmp_path / "layers"))
    assert not os.path.exists(tmp_path / "layers" / "gold")


def test_replay_on_real_tables_equals_pandas_day_by_day(spark, data_dir):
    import pandas as pd

    from quire.plans import corrections, lakehouse
    from quire.plans.books import SILVER_COLUMNS
    d = f"{data_dir}/sf0.001"
    got = corrections.replay_update_batches(spark, d).drop("ingestion_time").toPandas()
    silver = lakehouse.silver_from_bronze(lakehouse.bronze_from_valid(lakehouse.valid_rows(spark, d))) \
        .drop("ingestion_time").toPandas()
    ups = corrections.read_updates(spark, d).toPandas()
    ups["day"] = pd.to_datetime(ups["changed_at"], utc=True).dt.date
    cols = [c for c in SILVER_COLUMNS if c != "ingestion_time"]
    cur = silver[cols].copy()
    for day in sorted(ups["day"].unique()):
        batch = ups[ups["day"] == day][cols]
        keyed = batch[batch["book_id"].notna()]
        counts = keyed["book_id"].value_counts()
        if any(k in set(cur["book_id"].dropna()) for k in counts[counts >= 2].index):
            continue
        rows = []
        src = {k: g.iloc[0] for k, g in keyed.groupby("book_id")}
        for _, r in cur.iterrows():
            rows.append(src[r["book_id"]] if pd.notna(r["book_id"]) and r["book_id"] in src else r)
        present = set(cur["book_id"].dropna())
        rows += [r for _, r in batch.iterrows() if pd.isna(r["book_id"]) or r["book_id"] not in present]
        cur = pd.DataFrame(rows, columns=cols).reset_index(drop=True)

    def canon(df):
        return sorted(tuple(None if pd.isna(v) else (str(v) if not isinstance(v, (int, float)) else float(v))
                            for v in row) for row in df[cols].itertuples(index=False))
    assert canon(got) == canon(cur)


def test_upsert_on_real_tables_equals_pandas_merge(spark, data_dir):
    import pandas as pd

    from quire.plans import corrections, lakehouse
    from quire.plans.books import SILVER_COLUMNS
    d = f"{data_dir}/sf0.001"
    cols = [c for c in SILVER_COLUMNS if c != "ingestion_time"]
    got = corrections.upsert_book_changes(spark, d).select(*cols).toPandas()
    silver = lakehouse.silver_from_bronze(lakehouse.bronze_from_valid(lakehouse.valid_rows(spark, d))) \
        .select(*cols).toPandas()
    ups = corrections.read_updates(spark, d).toPandas()
    keyed = ups[ups["book_id"].notna()].sort_values(["changed_at", "change_id"]).groupby("book_id").tail(1)
    src = {r["book_id"]: r for _, r in keyed.iterrows()}
    rows = [src[r["book_id"]][cols] if pd.notna(r["book_id"]) and r["book_id"] in src else r
            for _, r in silver.iterrows()]
    present = set(silver["book_id"].dropna())
    rows += [r[cols] for _, r in keyed.iterrows() if r["book_id"] not in present]
    rows += [r[cols] for _, r in ups[ups["book_id"].isna()].iterrows()]
    want = pd.DataFrame(rows, columns=cols)

    def canon(df):
        return sorted(tuple(None if pd.isna(v) else (str(v) if not isinstance(v, (int, float)) else float(v))
                            for v in row) for row in df[cols].itertuples(index=False))
    assert canon(got) == canon(want)


def test_stamped_layers_hold_the_valid_rows_with_one_instant(spark, data_dir):
    import datetime as dt

    from quire.plans import intake, lakehouse
    from quire.sources.tables import SUBMISSION_COLUMNS
    d = f"{data_dir}/odd"
    start = dt.datetime.now(dt.timezone.utc)
    valid = intake.valid_submissions(spark, d)
    for job in (intake.bronze_ingestion_stamp, lakehouse.append_bronze_checked):
        out = job(spark, d)
        assert out.select(*SUBMISSION_COLUMNS).exceptAll(valid).count() == 0
        assert valid.exceptAll(out.select(*SUBMISSION_COLUMNS)).count() == 0
        stamps = out.select("ingestion_time").distinct().collect()
        assert len(stamps) == 1 and stamps[0][0] >= start.replace(tzinfo=None) - dt.timedelta(seconds=1)
