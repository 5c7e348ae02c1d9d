"""Label-file jobs checked against plain-Python versions over the same tables.

The label-service answers are ZIP archives, JSON failure lists, broken bytes or
NULL; SQL cannot open archives, so each job here is compared with a direct
``zipfile`` / ``base64`` computation over the rows read by pyarrow.
"""

import base64
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from parcelwise.jobs import labels

MEMBER = "Etiqueta de envio.txt"
ANCHOR = "^FS^XZ"


def table_rows(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def open_label(body):
    if body is None:
        return None, "no_body"
    if not body.startswith(b"PK"):
        return None, "not_archive"
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as z:
            if MEMBER not in z.namelist():
                return None, "missing_label"
            return z.read(MEMBER).decode("utf-8"), None
    except Exception:
        return None, "bad_archive"


def expected_archives(folder):
    out = {}
    for r in table_rows(folder, "label_responses", ["response_id", "shipping_id", "body"]):
        out[r["response_id"]] = (r["shipping_id"], *open_label(r["body"]))
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_extract_label_archives_matches_zipfile(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.response_id: (r.shipping_id, r.label, r.error)
           for r in labels.extract_label_archives(spark, tables).collect()}
    want = expected_archives(tables)
    assert got == want
    # every error class the job can give is exercised by the tables
    assert {e for _, _, e in want.values()} >= {None, "not_archive", "no_body"}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stamp_and_encode_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = {}
    for rid, (sid, label, _) in expected_archives(tables).items():
        if label is None:
            continue
        stamped = label.replace(ANCHOR, f" - {sid}{ANCHOR}")
        want[rid] = (stamped, base64.b64encode(stamped.encode("utf-8")).decode("ascii"))
    df = labels.stamp_and_encode_labels(spark, tables)
    got = {r.response_id: (r.stamped, r.encoded) for r in df.collect()}
    assert got == want
    assert all("\n" not in e and "\r" not in e for _, e in got.values())


def printer_of(folder, station):
    ids = [r["ref_id"] for r in table_rows(folder, "label_rules")
           if r["kind"] == "printer" and r["station"] == station]
    return min(ids) if ids else None


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_build_print_jobs_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    printer = printer_of(tables, "estacion1")
    want = {}
    for rid, (sid, label, _) in expected_archives(tables).items():
        if label is None:
            continue
        stamped = label.replace(ANCHOR, f" - {sid}{ANCHOR}")
        want[rid] = (printer, f"Etiqueta {sid}", "raw_base64",
                     base64.b64encode(stamped.encode("utf-8")).decode("ascii"))
    df = labels.build_print_jobs(spark, tables)
    assert df.columns == ["response_id", "printer_id", "title", "content_type", "content"]
    got = {r.response_id: tuple(r)[1:] for r in df.collect()}
    assert got == want


def test_print_jobs_round_trip_as_json(spark, sf_dir, scratch):
    out = os.path.join(scratch, "jobs")
    labels.write_print_jobs(spark, sf_dir, out)
    back = spark.read.schema("response_id long, printer_id long, title string, content_type string, content string").json(out)
    want = labels.build_print_jobs(spark, sf_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_write_attachments_round_trip(spark, sf_dir, scratch):
    out = os.path.join(scratch, "attachments")
    labels.write_attachments(spark, sf_dir, out)
    want = labels.build_attachments(spark, sf_dir)
    back = spark.read.parquet(out).select(*want.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_archives_landed_as_files_give_the_rows_of_the_table(spark, sf_dir, scratch):
    rows = table_rows(sf_dir, "label_responses", ["response_id", "shipping_id", "body"])[:60]
    good = next(r["body"] for r in rows if open_label(r["body"])[0])
    # a made-up encrypted archive: the flag for encryption is set in both headers of a good one
    locked = bytearray(good)
    locked[6] |= 1
    locked[good.index(b"PK\x01\x02") + 8] |= 1
    rows += [{"response_id": 10**9, "shipping_id": 1, "body": bytes(locked)}, {"response_id": 10**9 + 1, "shipping_id": 1, "body": good[:40]}]
    os.makedirs(f"{scratch}/answers")
    for r in rows:
        with open(f"{scratch}/answers/{r['response_id']}-{r['shipping_id']}.zip", "wb") as f:
            f.write(r["body"] or b"")
    with open(f"{scratch}/answers/notes.txt", "w") as f:
        f.write("not an answer")
    labels.write_labels_of_files(spark, f"{scratch}/answers", f"{scratch}/labels")
    got = {r.response_id: (r.shipping_id, r.label, r.error) for r in spark.read.parquet(f"{scratch}/labels").collect()}
    assert got == {r["response_id"]: (r["shipping_id"], *open_label(r["body"])) for r in rows if r["body"]}
    assert got[10**9][2] == got[10**9 + 1][2] == "bad_archive"
