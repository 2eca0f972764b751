"""Malformed and edge inputs for the export reader and the message parser.

All lines below are made up for the tests."""

import datetime as dt

from reelstats import jobs, schemas
from reelstats.operators import changes as ch
from reelstats.operators.merge import apply_changes
from reelstats.sources.export_file import parse_export_lines
from reelstats.sources.messages import encode_changes, parse_changes

EXPORT_LINES = [
    "9|Theta|2001||30|5|ok|1400000000",
    '9|"Theta" 2|2001|Drama|31|5|ok|1400000000',
    "9|Theta||Drama|32|5|ok|1400000000",
    "9|Theta|2001|Drama|33|5|ok|2147483648",
    "9|The|ta|2001|Drama|34|5|ok|1400000000",
    "x|Theta|2001|Drama|35|5|ok|1400000000",
    "9|Theta|2001|Drama,Crime|36|5||1400000000\r",
    "",
    "9|Theta|2001|Drama|37| 5|ok|1400000000",
    "9|Theta|2001|Drama|38|5|ok|",
    "9|Theta|2001|Drama",
    "9||2001|Drama|39|99999999999|ok|1400000000",
]


def test_export_reader(spark):
    lines = spark.createDataFrame([(v,) for v in EXPORT_LINES], schemas.LINES)
    rows, rejects = parse_export_lines(lines)
    got = {r.rating_id: r for r in rows.collect()}
    assert sorted(got) == [30, 31, 32, 33, 36, 38]
    assert got[30].genres == [""]
    assert got[31].title == '"Theta" 2'
    assert got[32].year is None
    assert got[33].rated_at == dt.datetime(2038, 1, 19, 3, 14, 8)
    assert got[36].genres == ["Drama", "Crime"] and got[36].feeling is None
    assert got[38].rated_at is None
    rejected = sorted(r.value for r in rejects.collect())
    assert rejected == sorted([
        "9|The|ta|2001|Drama|34|5|ok|1400000000",
        "x|Theta|2001|Drama|35|5|ok|1400000000",
        "",
        "9|Theta|2001|Drama|37| 5|ok|1400000000",
        "9|Theta|2001|Drama",
        "9||2001|Drama|39|99999999999|ok|1400000000",
    ])


MESSAGES = [
    '"10"|"MOVIES"|"I"|"9"|"A|""B"", C,2015"',
    "11|MOVIES|I|9|Iota,2017",
    "12|MOVIES|I|10|Kappa,n/a",
    "13|MOVIE_RATINGS|I|1|1,2,1388534399",
    "14|MOVIE_RATINGS|I|40|1,x,1400000000",
    "15|MOVIE_GENRE|I|4|Action",
    "16|MOVIES|I|11|",
    "x|MOVIES|I",
    '"17"|"MOVIES"|"I"|"12"|"open',
    '"18"x|MOVIES|I|12|Lambda,2001',
    '"19"|"MOVIES"|"I"|""|"Mu,2002"',
]


def _messages(spark):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(v, when) for v in MESSAGES], schemas.MESSAGES)


def test_message_parser(spark):
    events, rejects = parse_changes(_messages(spark))
    got = {r.id: r for r in events.collect()}
    assert sorted(got) == [10, 11, 12, 13, 14, 15]
    assert got[10].payload == 'A|"B", C,2015' and got[10].key_value == 9
    assert got[11].target == "MOVIES"
    assert len(rejects.collect()) == 5


def test_typed_payloads(spark):
    events, _ = parse_changes(_messages(spark))
    films = {r.id: r for r in ch.movie_changes(events).collect()}
    assert films[10].title == 'A|"B", C' and films[10].year == 2015
    assert films[12].title == "Kappa" and films[12].year is None
    ratings = {r.id: r for r in ch.rating_changes(events).collect()}
    assert ratings[14].rating_value is None and ratings[14].movie_id == 1


def test_batch_effects(spark):
    events, _ = parse_changes(_messages(spark))
    movies = spark.createDataFrame(
        [(4, "Delta", 2009, [""]), (1, "Alpha", 1994, ["Crime"])], schemas.MOVIES
    )
    ratings = spark.createDataFrame(
        [(1, 1, 10, "good", dt.datetime(2013, 12, 31, 23, 59, 59))], schemas.RATINGS
    )
    new_movies, new_ratings = apply_changes(movies, ratings, events)
    m = {r.movie_id: r for r in new_movies.collect()}
    assert m[9].title == "Iota" and m[9].year == 2017
    assert m[10].year is None
    assert m[4].genres == ["", "Action"]
    r = {x.rating_id: x for x in new_ratings.collect()}
    assert r[1].rating_value == 2 and r[1].feeling is None
    assert r[40].rating_value is None


def test_payload_edge_cases(spark):
    rows = [
        (1, "MOVIES", "I", 1, "No comma"),
        (2, "MOVIES", "I", 2, "Padded, 2015 "),
        (3, "MOVIES", "I", 3, "Trailing,"),
        (4, "MOVIE_RATINGS", "I", 4, "5"),
        (5, "MOVIE_RATINGS", "I", 5, "5, 7 ,1400000000,extra"),
        (6, "movies", "I", 6, "Lower,2000"),
        (7, "MOVIES", "I", None, "No key,2000"),
        (8, "MOVIES", "I", 8, None),
    ]
    changes = spark.createDataFrame(rows, schemas.CHANGES)
    films = {r.id: r for r in ch.movie_changes(changes).collect()}
    assert sorted(films) == [1, 2, 3]
    assert films[1].title == "No comma" and films[1].year is None
    assert films[2].title == "Padded" and films[2].year == 2015
    assert films[3].title == "Trailing" and films[3].year is None
    ratings = {r.id: r for r in ch.rating_changes(changes).collect()}
    assert ratings[4].movie_id == 5 and ratings[4].rating_value is None
    assert ratings[5].rating_value == 7 and ratings[5].rated_at is not None


def test_encode_quotes_everything(spark):
    changes = spark.createDataFrame(
        [(5, "MOVIE_RATINGS", "I", 24, "3,7,1420070400"), (6, "MOVIES", "I", None, 'a"b|c')],
        schemas.CHANGES,
    )
    values = {r.id: r.value for r in encode_changes(changes).collect()}
    assert values[5] == '"5"|"MOVIE_RATINGS"|"I"|"24"|"3,7,1420070400"'
    assert values[6] == '"6"|"MOVIES"|"I"|""|"a""b|c"'


def test_keyed_table_from_a_document_dump(spark, scratch):
    from reelstats.sources.tables import read_keyed_table

    # A made-up document dump: key under _id, numbers as text, an extra field.
    docs = [
        '{"_id": 7, "title": "Eta", "year": "2001", "genres": ["Drama"], "extra": 1}',
        '{"_id": 8, "title": "Theta"}',
    ]
    spark.createDataFrame([(d,) for d in docs], "value string").write.text(f"{scratch}/dump")
    movies = read_keyed_table(spark, f"{scratch}/dump", "movies", fmt="json")
    assert movies.columns == schemas.MOVIE_COLUMNS
    rows = {r.movie_id: r for r in movies.collect()}
    assert rows[7].year == 2001 and rows[7].genres == ["Drama"]
    assert rows[8].year is None and rows[8].genres is None


def test_a_batch_is_merged_when_only_some_joins_turn_into_broadcasts(spark, scratch):
    tables = {
        "movies": spark.range(3000).selectExpr("id as movie_id", "concat('Film ', id) as title", "2000 as year", "array('Drama') as genres"),
        "ratings": spark.range(3000).selectExpr("id as rating_id", "id as movie_id", "5 as rating_value", "'fair' as feeling", "timestamp_seconds(id) as rated_at"),
        "changes": spark.range(3000).selectExpr(
            "id", "case when id % 30 = 0 then 'MOVIES' when id % 3 = 0 then 'MOVIE_GENRE' else 'MOVIE_RATINGS' end as target",
            "'I' as operation", "id + 1000 as key_value",
            "case when id % 30 = 0 then concat('New ', id, ',2001') when id % 3 = 0 then 'Comedy' else concat(id, ',5,', id) end as payload"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    try:
        films = {r.movie_id: r for r in jobs.apply_changes(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(films) == 3333
    assert (films[0].title, films[1000].title, films[3970].title, films[3997].title) == ("Film 0", "New 0", "New 2970", None)
    assert (films[1000].genres, films[1003].genres, films[3970].genres) == (["Drama"], ["Comedy", "Drama"], None)
