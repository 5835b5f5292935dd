"""Member lines, parsers, archives, the ingest and the stored tables."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.plans.ingest import ingest_archives
from tallyflow.sources import store
from tallyflow.sources.archives import unpack_archives, with_line_ids
from tallyflow.sources.counts import BadLinesError, load_counts, quarantine_bad_count_lines
from tallyflow.sources.manifest import clean_manifest, fetch_archives, fetch_report
from tallyflow.sources.sites import load_raw_sites
from tests.helpers import spark_rows

# Made-up count files: the second has its columns in another order, CRLF line
# ends and its header repeated mid-file; both describe the same three rows.
CLEAN = [
    "UniekeMeetpuntRichtingCode;Datum;Tijd;Categorie;Intensiteit",
    "1150-1;30-06-15;08:00;bike;5",
    "1150-2;1-7-15;8:15;ebike;7",
    "1150-2;01-07-15;23:45;bike;-1",
]
REORDERED = [
    "Tijd;Categorie;Datum;UniekeMeetpuntRichtingCode;Intensiteit\r",
    "08:00;bike;30-06-15;1150-1;5\r",
    "Tijd;Categorie;Datum;UniekeMeetpuntRichtingCode;Intensiteit\r",
    "",
    "8:15;ebike;1-7-15;1150-2;7\r",
    "23:45;bike;01-07-15;1150-2;-1\r",
]
BAD = [
    "UniekeMeetpuntRichtingCode;Datum;Tijd;Categorie;Intensiteit",
    "1150-1;30-06-15;08:00",
    "1150-1;30-06-15;08:00;bike;abc",
    "1150-1;30-06-15;08:00;bike;",
    "1150-1;31-06-15;08:00;bike;1",
    "1150-1;30-06-15;24:00;bike;1",
    "1150-1;30-06-15;08:00;bike;99999999999999999999",
    "1150-1;30-06-15;0800;bike;1",
    "1150-1;30-06-2015;08:00;bike;1",
    "1150-1;29-02-15;08:00;bike;1",
]


def lines_df(spark, members: dict[str, list[str]], archive: str = "a.zip"):
    rows, line_id = [], 0
    for member, lines in members.items():
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, archive, member, no, line))
            line_id += 1
    return spark.createDataFrame(rows, schemas.LINES)


def test_each_file_is_read_by_its_own_header(spark):
    a = load_counts(lines_df(spark, {"x_T.csv": CLEAN}))
    b = load_counts(lines_df(spark, {"y_T.csv": REORDERED}))
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    assert sorted(spark_rows(a.select("date_text", "slot"))) == [
        ("01-07-15", "08:15"), ("01-07-15", "23:45"), ("30-06-15", "08:00")]


def test_bad_lines_get_the_first_reason(spark):
    rejects = quarantine_bad_count_lines(lines_df(spark, {"b_T.csv": BAD}))
    got = sorted((r.line_no, r.reason) for r in rejects.collect())
    assert got == [(2, "short_row"), (3, "bad_count"), (4, "bad_count"), (5, "bad_date"),
                   (6, "bad_time"), (7, "bad_count"), (8, "bad_time"), (9, "bad_date"), (10, "bad_date")]


def test_load_fails_on_bad_lines_unless_rejects_are_wanted(spark, scratch):
    root = os.path.join(scratch, "load-rejects")
    with pytest.raises(BadLinesError):
        load_counts(lines_df(spark, {"b_T.csv": BAD}))
    assert load_counts(lines_df(spark, {"b_T.csv": BAD}), rejects_root=root).count() == 0
    assert store.read_rejects(spark, root).count() == 9


def site_line(channel, street, site, direction, x, y):
    fields = [""] * 29
    fields[0], fields[1], fields[3], fields[4], fields[5] = "MP", channel, street, site, direction
    fields[11], fields[12] = x, y
    return ";".join(fields)


def test_site_lines_bind_names_and_skip_short_rows(spark):
    header = ["H"] * 29
    header[1], header[3], header[4], header[5] = "MeetpuntRichtingCode", "StraatNaamWegVak", "MeetpuntCode", "RichtingCode"
    lines = [";".join(header), site_line("1150-1", "Straße", "1150", "1", "1.5", ""), "1150-2;short"]
    got = spark_rows(load_raw_sites(lines_df(spark, {"m_Locatie.csv": lines})))
    assert got == [("1150-1", "Straße", "1150", "1", "1.5", "")]


def make_zip(path: str, members: dict[str, list[str]]) -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, lines in members.items():
            zf.writestr(name, "".join(line + "\n" for line in lines))
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_manifest_is_trimmed_and_deduplicated(spark):
    manifest = spark.createDataFrame(
        [(0, " file:///x.zip\r\n"), (1, ""), (2, "file:///x.zip"), (3, "\tfile:///y.zip ")], schemas.MANIFEST)
    assert sorted(r.archive for r in clean_manifest(manifest).collect()) == ["file:///x.zip", "file:///y.zip"]


def test_archives_round_trip_and_ingest(spark, scratch):
    folder = os.path.join(scratch, "archives")
    os.makedirs(folder, exist_ok=True)
    site_header = ["H"] * 29
    site_header[1], site_header[3], site_header[4], site_header[5] = (
        "MeetpuntRichtingCode", "StraatNaamWegVak", "MeetpuntCode", "RichtingCode")
    members = {
        "m_T.csv": CLEAN,
        "m_Locatie.csv": [";".join(site_header), site_line("1150-1", "A", "1150", "1", "136000", "456000"),
                          site_line("1150-2", "A", "1150", "2", "136001", "456001")],
    }
    make_zip(os.path.join(folder, "one.zip"), members)
    uri = f"file://{folder}/one.zip"
    manifest = spark.createDataFrame([(0, uri + "\n"), (1, "  "), (2, uri)], schemas.MANIFEST)
    report = spark_rows(fetch_report(fetch_archives(manifest)).select("archive", "status"))
    assert report == [(uri, "fetched")]
    unpacked = unpack_archives(fetch_archives(manifest))
    got = sorted(spark_rows(unpacked.select("member", "line_no", "line")))
    want = sorted((m, i + 1, line) for m, ls in members.items() for i, line in enumerate(ls))
    assert got == want

    root = os.path.join(scratch, "ingest-ok")
    out = spark_rows(ingest_archives(manifest, root))
    assert out == [(uri, "loaded", 3, 2, 0)]
    assert store.read_counts(spark, root).count() == 3
    assert store.read_sites(spark, root).count() == 2

    missing = spark.createDataFrame([(0, uri), (1, f"file://{folder}/absent.zip")], schemas.MANIFEST)
    root2 = os.path.join(scratch, "ingest-missing")
    statuses = sorted((r.archive.rsplit("/", 1)[-1], r.status) for r in ingest_archives(missing, root2).collect())
    assert statuses == [("absent.zip", "missing"), ("one.zip", "loaded")]
    assert not os.path.exists(os.path.join(root2, "counts"))


def test_each_archive_is_fetched_once_and_a_damaged_one_is_reported(spark, scratch, monkeypatch):
    from tallyflow.plans import ingest

    folder = os.path.join(scratch, "damaged")
    os.makedirs(folder)
    make_zip(os.path.join(folder, "good.zip"), {"m_T.csv": CLEAN})
    with open(os.path.join(folder, "bad.zip"), "w") as fh:
        fh.write("<html>made up error page</html>")
    fetches = spark.sparkContext.accumulator(0)

    def counted(*arguments):
        def count(batches):
            for batch in batches:
                fetches.add(len(batch))
                yield batch

        return fetch_archives(*arguments).mapInPandas(count, "archive string, content binary, error string")

    monkeypatch.setattr(ingest, "fetch_archives", counted)
    manifest = spark.createDataFrame([(0, f"file://{folder}/good.zip"), (1, f"file://{folder}/bad.zip")], schemas.MANIFEST)
    root = os.path.join(scratch, "ingest-damaged")
    got = sorted((r.archive.rsplit("/", 1)[-1], r.status, r.count_rows) for r in ingest.ingest_archives(manifest, root).collect())
    assert got == [("bad.zip", "corrupt", 0), ("good.zip", "loaded", 3)]
    assert fetches.value == 2
    assert not os.path.exists(os.path.join(root, "counts"))


def zip_bytes(members: dict[str, list[str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, lines in members.items():
            zf.writestr(name, "".join(line + "\n" for line in lines))
    return buf.getvalue()


def test_deliveries_use_the_latest_sound_copy(spark, scratch):
    from tallyflow.plans.ingest import bad_site_lines, ingest_deliveries

    header = ["H"] * 29
    header[1], header[3], header[4], header[5] = "MeetpuntRichtingCode", "StraatNaamWegVak", "MeetpuntCode", "RichtingCode"
    sites = [";".join(header), site_line("1150-1", "A", "1150", "1", "1", "2"), "1150-2;short"]
    whole = zip_bytes({"m_T.csv": CLEAN, "m_Locatie.csv": sites})
    delivered = spark.createDataFrame(
        [(1, "x", zip_bytes({"m_T.csv": CLEAN[:2]})), (2, "x", whole), (3, "x", whole[:-40]), (4, "y", b"")],
        "file_id long, archive string, content binary")
    root = os.path.join(scratch, "deliveries")
    got = sorted(spark_rows(ingest_deliveries(delivered, root).select("file_id", "status", "count_rows", "site_records", "rejected_rows")))
    assert got == [(1, "replaced", 0, 0, 0), (2, "loaded", 3, 1, 1), (3, "corrupt", 0, 0, 0), (4, "corrupt", 0, 0, 0)]
    assert store.read_counts(spark, root).count() == 3 and store.read_sites(spark, root).count() == 1
    short = spark_rows(bad_site_lines(delivered, root))
    assert short == [(2, "x", "m_Locatie.csv", 3, 2, "1150-2;short")]


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    from pyspark.sql import functions as F

    path = os.path.join(scratch, "replaced")
    store.replace_table(spark.range(5), path)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made-up failure"):
        store.replace_table(broken, path)
    assert store.read_current(spark, path).count() == 5
    store.replace_table(spark.range(7), path)
    assert store.read_current(spark, path).count() == 7


def test_line_ids_are_unique_and_stable(spark):
    df = lines_df(spark, {"a_T.csv": CLEAN, "b_T.csv": REORDERED}).drop("line_id")
    first = {(r.member, r.line_no): r.line_id for r in with_line_ids(df).collect()}
    second = {(r.member, r.line_no): r.line_id for r in with_line_ids(df.repartition(3)).collect()}
    assert first == second and len(set(first.values())) == len(first)


def test_named_results_honour_save_modes(spark):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    store.save_result(spark, df, "modes", "overwrite")
    store.save_result(spark, df, "modes", "append")
    assert store.read_result(spark, "modes").count() == 2
    store.save_result(spark, df, "modes", "ignore")
    assert store.read_result(spark, "modes").count() == 2
    with pytest.raises(Exception):
        store.save_result(spark, df, "modes", "error")
    store.save_result(spark, spark.sparkContext.parallelize([(2, "b")]).map(lambda r: r), "modes", "overwrite")
    assert store.read_result(spark, "modes").count() == 1
    with pytest.raises(ValueError, match="not a table of rows"):
        store.save_result(spark, [1, 2, 3], "modes")


def test_month_read_prunes_other_months(spark, scratch):
    from tests import golden

    root = os.path.join(scratch, "by-month")
    store.write_counts(golden.counts(spark), root)
    store.write_counts(golden.counts(spark), root)
    assert store.read_counts(spark, root).count() == len(golden.COUNT_LINES)
    july = store.read_counts_month(spark, root, "2015-07")
    assert july.count() == 4
    plan = july._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2015-07" in plan


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_members_of_one_name_keep_their_own_encodings(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for text in ("caf\u00e9\n".encode("latin-1"), "caf\u00e9\n".encode()):
            archive.writestr("a_T.csv", text)
    fetched = spark.createDataFrame([("twice", bytearray(packed.getvalue()))], "archive string, content binary")
    assert [row.line for row in unpack_archives(fetched).collect()] == ["caf\u00e9"] * 2
