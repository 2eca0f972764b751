"""Laws: round trips, replay and batch-split invariance, idempotent loads,
and the page replay against a page-by-page brute force."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import denormalize as dn
from reelstats.operators.facts import rated_movie_totals
from reelstats.operators.insights import average_by_year, compute_insights
from reelstats.operators.merge import apply_changes
from reelstats.plans import bulk
from reelstats.plans.replay import average_by_year_by_page, paged_changes
from reelstats.sources.export_file import encode_export, read_export, read_refused, write_export
from reelstats.sources.messages import encode_changes, parse_changes
from reelstats.sources.tables import read_source, read_table
from tests.compare import same_rows, spark_rows


def _rows(df: DataFrame, cols):
    return sorted(spark_rows(df.select(*cols)), key=repr)


def test_message_round_trip(spark, data_root):
    changes = read_table(spark, f"{data_root}/odd", "changes")
    events, rejects = parse_changes(encode_changes(changes))
    kept = changes.where(F.col("key_value").isNotNull() & (F.col("payload") != ""))
    assert same_rows(spark_rows(events), spark_rows(kept))
    assert rejects.count() == changes.count() - kept.count()


def test_export_round_trip(spark, data_root, scratch):
    rows = dn.denormalize(read_source(spark, f"{data_root}/odd"))
    lines, set_aside = write_export(rows, f"{scratch}/export")
    back, rejects = read_export(spark, lines)
    refused = encode_export(rows)[1]
    assert rejects.count() == 0
    assert same_rows(spark_rows(refused), spark_rows(read_refused(spark, set_aside)))
    expected = rows.join(refused.select("rating_id"), "rating_id", "left_anti").select(
        "movie_id",
        F.when(F.col("title") != "", F.col("title")).alias("title"),
        "year", "genres", "rating_id", "rating_value",
        F.when(F.col("feeling") != "", F.col("feeling")).alias("feeling"),
        "rated_at",
    )
    assert same_rows(spark_rows(back), spark_rows(expected))


def test_export_of_no_rows_is_readable(spark, data_root, scratch):
    rows = dn.denormalize(read_source(spark, f"{data_root}/odd")).limit(0)
    lines, set_aside = write_export(rows, f"{scratch}/empty-export")
    assert read_export(spark, lines)[0].count() == read_refused(spark, set_aside).count() == 0


def test_lookups_too_large_to_ship_give_the_same_rows(spark, data_root, monkeypatch):
    src = read_source(spark, f"{data_root}/odd")
    shipped = spark_rows(dn.denormalize(src))
    monkeypatch.setattr(dn, "LOOKUP_ROWS", 0)
    assert same_rows(spark_rows(dn.denormalize(src)), shipped)


def _tables(spark, folder):
    return (read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"),
            read_table(spark, folder, "changes"))


def test_apply_twice_changes_nothing(spark, data_root):
    movies, ratings, changes = _tables(spark, f"{data_root}/odd")
    once_m, once_r = apply_changes(movies, ratings, changes)
    once_m, once_r = once_m.cache(), once_r.cache()
    twice_m, twice_r = apply_changes(once_m, once_r, changes)
    assert same_rows(spark_rows(once_m), spark_rows(twice_m))
    assert same_rows(spark_rows(once_r), spark_rows(twice_r))


def test_batches_compose(spark, data_root, scratch):
    movies, ratings, changes = _tables(spark, f"{data_root}/odd")
    whole_m, whole_r = apply_changes(movies, ratings, changes)
    ids = sorted(r.id for r in changes.select("id").collect())
    cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3]]
    m, r = movies, ratings
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for i, (lo, hi) in enumerate(bounds):
        part = changes
        if lo is not None:
            part = part.where(F.col("id") >= lo)
        if hi is not None:
            part = part.where(F.col("id") < hi)
        m, r = apply_changes(m, r, part)
        m.write.parquet(f"{scratch}/m{i}")
        r.write.parquet(f"{scratch}/r{i}")
        m, r = spark.read.parquet(f"{scratch}/m{i}"), spark.read.parquet(f"{scratch}/r{i}")
    assert same_rows(spark_rows(whole_m.select(*schemas.MOVIE_COLUMNS)),
                     spark_rows(m.select(*schemas.MOVIE_COLUMNS)))
    assert same_rows(spark_rows(whole_r.select(*schemas.RATING_COLUMNS)),
                     spark_rows(r.select(*schemas.RATING_COLUMNS)))


def test_bulk_ingest_is_idempotent(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    store = bulk.new_store(spark, scratch, f"{folder}/movies.parquet", f"{folder}/ratings.parquet")
    lines = read_table(spark, folder, "export_lines")
    bulk.bulk_ingest(store, lines)
    first = spark_rows(store.read("ratings").select(*schemas.RATING_COLUMNS))
    first_best = spark_rows(store.read("best_movies"))
    bulk.bulk_ingest(store, lines)
    assert same_rows(first, spark_rows(store.read("ratings").select(*schemas.RATING_COLUMNS)))
    assert same_rows(first_best, spark_rows(store.read("best_movies")))
    assert len(store.manifests()) == 3
    # The second load updated the totals incrementally; they equal a full recompute.
    full = compute_insights(store.read("movies"), store.read("ratings"))
    for name, df in full.items():
        assert same_rows(spark_rows(df), spark_rows(store.read(name))), name


def test_refresh_replaces_insights_whole(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    store = bulk.new_store(spark, scratch, f"{folder}/movies.parquet", f"{folder}/ratings.parquet")
    bulk.refresh_insights(store)
    empty_ratings = spark.createDataFrame([], schemas.RATINGS)
    store.commit({"ratings": store.write_table("ratings", empty_ratings)})
    bulk.refresh_insights(store)
    assert all(store.read(n).count() == 0 for n in ("best_movies", "average_by_year"))


def test_page_replay_matches_page_by_page(spark, data_root, scratch):
    movies, ratings, changes = _tables(spark, f"{data_root}/odd")
    page_size = 700
    got = average_by_year_by_page(movies, ratings, changes, page_size)
    paged = paged_changes(changes, page_size).cache()
    pages = paged.agg(F.max("page")).first()[0]
    expected = []
    m, r = movies, ratings
    for p in range(1, pages + 1):
        m, r = apply_changes(m, r, paged.where(F.col("page") == p).drop("page"))
        m.write.parquet(f"{scratch}/m{p}")
        r.write.parquet(f"{scratch}/r{p}")
        m, r = spark.read.parquet(f"{scratch}/m{p}"), spark.read.parquet(f"{scratch}/r{p}")
        expected.append(
            average_by_year(rated_movie_totals(m, r)).select(
                F.lit(p).alias("page"), "year", "average"
            )
        )
    want = reduce(DataFrame.unionByName, expected)
    assert same_rows(spark_rows(got), spark_rows(want))
