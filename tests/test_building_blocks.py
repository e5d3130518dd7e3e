import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.dates import parse_dates_by_shape
from strata.operators import posts as PO
from strata.session import run_folder, unique_name
from strata.sources import catalog as C
from strata.sources.files import read_csv_typed, read_quote_files, write_csv_report


def test_parse_dates_by_shape(spark):
    rules = [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"), (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z", "d.M.yyyy")]
    df = spark.createDataFrame([("2020-04-15",), ("15.4.2020",), ("2020/04/15",), ("31.2.2020",)], "s string")
    got = [r[0] for r in df.select(parse_dates_by_shape("s", rules)).collect()]
    assert got == [dt.date(2020, 4, 15), dt.date(2020, 4, 15), None, None]


def test_parse_posts_from_json(spark):
    # A made-up post record as JSON text.
    raw = spark.createDataFrame([('{"id": 7, "user": {"screen_name": "ann"}, "full_text": "hi, \\"you\\"", '
                                  '"favorite_count": 1, "retweet_count": 0, "created_at": "2023-01-02T03:04:05", '
                                  '"is_repost": false, "fetched_at": "2024-01-01T00:00:00"}',), ("{bad",)], "payload string")
    flat = PO.flatten_posts(PO.parse_posts(raw)).collect()
    assert flat[0].user == "ann" and flat[0].text == 'hi, "you"' and flat[0].created_at == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert flat[1].id is None


def test_bucketed_table_drop_keeps_files(spark, data_dir):
    db = unique_name("t")
    C.create_database(spark, db, run_folder(spark, "db"))
    path = run_folder(spark, "ext")
    cases = spark.read.parquet(f"{data_dir}/sf0.001/cases.parquet")
    C.write_bucketed(cases, f"{db}.cases_ext", path, ["state"], ["sno"], 4)
    info = {r.column_name: r for r in C.describe_table(spark, f"{db}.cases_ext").collect()}
    assert info["state"].is_partition and info["sno"].is_bucket and info["sno"].num_buckets == 4
    assert list(info) == ["sno", "dates", "cured", "deaths", "confirmed", "state"]
    C.drop_tables(spark, db, ["cases_ext"])
    assert spark.read.parquet(path).count() == cases.count()
    C.drop_tables(spark, db, cascade=True)
    assert not [d for d in spark.catalog.listDatabases() if d.name == db]


def test_update_where_and_create_table_as(spark):
    db = unique_name("t")
    C.create_database(spark, db, run_folder(spark, "db"))
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    fixed = C.update_where(df, F.col("v").isNull(), {"v": F.lit("missing")})
    C.create_table_as(fixed, f"{db}.fixed")
    assert sorted(map(tuple, spark.table(f"{db}.fixed").collect())) == [(1, "a"), (2, "missing")]


def test_query_to_path_and_typed_csv(spark, data_dir):
    quotes = spark.read.parquet(f"{data_dir}/sf0.001/quotes.parquet")
    path = run_folder(spark, "report")
    result = C.query_to_path(spark, "SELECT symbol, count(*) AS n FROM {q} GROUP BY symbol", path, q=quotes)
    back = read_csv_typed(spark, path, T.StructType([T.StructField("symbol", T.StringType()),
                                                     T.StructField("n", T.LongType())]))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, result.collect()))


def test_header_only_quote_file_adds_nothing(spark, tmp_path):
    folder = tmp_path / "quotes"
    folder.mkdir()
    (folder / "EMPTY.csv").write_text(",".join(schemas.QUOTE_RAW_NAMES) + "\n")
    df = read_quote_files(spark, str(folder))
    assert df.count() == 0 and df.columns == schemas.QUOTES.fieldNames()


def test_text_csv_writer_is_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a int")
    write_csv_report(df, str(tmp_path / "r"))
    write_csv_report(df, str(tmp_path / "r"))
    assert spark.read.option("header", "true").csv(str(tmp_path / "r")).count() == 1


def test_shared_root_registers_checkpoint_folder(spark):
    from strata.session import shared_root

    root = shared_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_command_line_runs_a_pipeline(spark, data_dir):
    from strata.cli import main

    out = run_folder(spark, "cli")
    assert main(["price-reports", "--input", f"{data_dir}/sf0.001/quotes.parquet", "--output", out]) == 0
    assert spark.read.option("header", "true").csv(f"{out}/price_summary").count() > 0
    posts_out = run_folder(spark, "cli_posts")
    assert main(["post-etl", "--posts", f"{data_dir}/sf0.001/posts.parquet", "--output", posts_out]) == 0


def test_command_line_runs_every_pipeline(spark, data_dir):
    from strata.cli import main
    from strata.session import unique_name

    root = f"{data_dir}/sf0.001"
    star = run_folder(spark, "cli_star")
    assert main(["trip-star", "--input", f"{root}/trips.parquet", "--output", star]) == 0
    assert spark.read.parquet(f"{star}/fact_table").count() > 0
    wh = run_folder(spark, "cli_wh")
    assert main(["case-warehouse", "--cases", f"{root}/cases.parquet", "--tests", f"{root}/tests.parquet",
                 "--database", unique_name("cli"), "--location", wh]) == 0
    assert spark.read.parquet(f"{wh}/state_summary").count() > 0
    weather = run_folder(spark, "cli_weather")
    assert main(["weather-etl", "--payloads", f"{root}/weather_payloads.parquet", "--output", weather,
                 "--run-ts", "2024-06-01T06:00:00"]) == 0
    assert spark.read.parquet(f"{weather}/observations").count() > 0
    feed = run_folder(spark, "cli_feed")
    assert main(["market-feed", "--output", feed, "--source-format", "parquet", "--source-path", root,
                 "--option", "pathGlobFilter=quote_messages.parquet", "--table", unique_name("cli_landed")]) == 0
    assert spark.read.parquet(f"{feed}/landed").count() > 0


def test_local_times_with_negative_offsets_and_iso_reformat(spark):
    from strata.functions.dates import reformat_dates
    from strata.functions.numbers import epoch_to_local, kelvin_to_celsius

    df = spark.createDataFrame([(1700000000, -10800, 273.15, "5/4/2020"), (0, 0, 300.0, "31/2/2020")],
                               "dt long, tz long, k double, s string")
    got = df.select(epoch_to_local("dt", "tz").alias("t"), kelvin_to_celsius("k").alias("c"),
                    reformat_dates("s", pattern="yyyy-MM-dd").alias("d")).collect()
    assert got[0].t == dt.datetime(2023, 11, 14, 19, 13, 20) and got[0].c == 0.0 and got[0].d == "2020-04-05"
    assert got[1].t == dt.datetime(1970, 1, 1) and got[1].c == 26.85 and got[1].d is None


def test_merge_into_refuses_a_table_without_dynamic_overwrite(spark):
    import pytest

    from strata.session import unique_name

    db = unique_name("t")
    C.create_database(spark, db, run_folder(spark, "db"))
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.LongType()),
                           T.StructField("p", T.StringType())])
    C.create_table(spark, f"{db}.static_table", schema, location=run_folder(spark, "st"), partition_by=["p"])
    rows = spark.createDataFrame([(1, 1, "a")], schema)
    with pytest.raises(ValueError):
        C.merge_into(spark, f"{db}.static_table", rows, ["k"], "v", "p")
