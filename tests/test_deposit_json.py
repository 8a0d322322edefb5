import json

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.deposits import decode_deposit_json, deposit_json
from keyedflow.plans import deposit_json as dj
from keyedflow.sources.logs import read_table

from .conftest import assert_same, data_dir, make_log, spark_rows

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MEMBERS = ("id", "customerName", "depositedAtTime", "amountDeposited")


def plain_decode(text):
    """Plain-Python statement of the acceptance rules, used to check the Spark decoder."""
    if text is None:
        return None
    try:
        doc, _ = json.JSONDecoder(parse_constant=_refuse).raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return None
    if not isinstance(doc, dict) or any(m not in doc for m in MEMBERS):
        return None
    fields = []
    for m in MEMBERS:
        v = doc[m]
        if m in ("id", "amountDeposited"):
            if type(v) is not int or not INT_MIN <= v <= INT_MAX:
                return None
            fields.append(v)
        elif isinstance(v, (dict, list)):
            return None
        elif v is None or isinstance(v, str):
            fields.append(v)
        elif isinstance(v, bool):
            fields.append("true" if v else "false")
        else:
            fields.append(str(v))
    return tuple(fields)


def _refuse(name):
    raise ValueError(name)


# Made-up JSON texts for this test, several of them deliberately malformed or mistyped.
F5 = [
    (0, "Ana", '{"id":0,"customerName":"Ana","depositedAtTime":"t","amountDeposited":5}'),
    (1, "Ana", '{"id":0,"customerName":"Ana","depositedAt":"t","amountDeposited":5}'),
    (2, "Ana", '{"id":"0","customerName":"Ana","depositedAtTime":"t","amountDeposited":5}'),
    (3, "Ana", '{"id":0,"customerName":null,"depositedAtTime":"t","amountDeposited":5}'),
    (4, "Ana", '{"id":0,"customerName":7,"depositedAtTime":"t","amountDeposited":5,"x":1}'),
    (5, "Ana", '{"id":0,"customerName":"Ana","depositedAtTime":"t","amountDeposited":5.5}'),
    (6, "Ana", '{"id":0,"customerName":"Ana","depositedAtTime":"t","amountDeposited":2147483648}'),
    (7, "Ana", '{"id":0,"customerName":"Ana","depositedAtTime":"t","amountDeposited":null}'),
    (8, "Ana", '{"id":'),
    (9, "Ana", ' {"id":1,"id":2,"customerName":"A\\u00e9","depositedAtTime":true,"amountDeposited":-5} tail'),
    (10, "Ana", '{"id":1,"customerName":{"a":1},"depositedAtTime":"t","amountDeposited":5}'),
    (11, "Ana", '{"id":1e2,"customerName":"A","depositedAtTime":"t","amountDeposited":5}'),
    (12, None, "[]"),
    (13, None, "{}"),
    (14, None, ""),
    (15, None, None),
    (15, None, None),
]


def test_numbers_keep_their_text_and_only_standard_json_counts(spark):
    # Made-up names for this test: each is written as given into an otherwise valid text.
    long_number = "1" * 45
    names = ["7.50", "1e2", long_number, "-0", "007", "NaN", "-Infinity", "'Ana'"]
    texts = [(i, None, '{"id":0,"customerName": %s ,"depositedAtTime":"t","amountDeposited":5}' % n) for i, n in enumerate(names)]
    texts.append((8, None, "{'id':0,'customerName':'A','depositedAtTime':'t','amountDeposited':5}"))
    decoded = dj.decode_json_log(make_log(spark, texts)).where("accepted")
    assert spark_rows(decoded, ["log_offset", "customer_name"]) == [(0, "7.50"), (1, "1e2"), (2, long_number), (3, "-0")]


def test_decode_fixture(spark):
    log = make_log(spark, F5)
    decoded = dj.decode_json_log(log)
    accepted = spark_rows(decoded.where("accepted"), ["log_offset", "id", "customer_name", "deposited_at", "amount_deposited"])
    assert accepted == sorted(
        [(0, 0, "Ana", "t", 5), (3, 0, None, "t", 5), (4, 0, "7", "t", 5), (9, 2, "Aé", "true", -5)], key=repr
    )
    rejected = spark_rows(decoded.where("not accepted"), ["log_offset", "value"])
    assert sorted(o for o, _ in rejected) == [1, 2, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15]
    assert dict(rejected)[8] == '{"id":' and dict(rejected)[15] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_plain_python_rules(spark, folder):
    log = read_table(spark, data_dir(folder), "deposit_json")
    rows = log.select("log_offset", "value", decode_deposit_json(F.col("value")).alias("d")).collect()
    for r in rows:
        want = plain_decode(r["value"])
        d = r["d"]
        got = (d["id"], d["customer_name"], d["deposited_at"], d["amount_deposited"]) if d["accepted"] else None
        assert got == want, (r["log_offset"], r["value"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_rejects_cover_every_record_once(spark, folder):
    path = dj._decoded_path(spark, data_dir(folder))
    acc, rej = dj.accepted_part(spark, path), dj.rejected_part(spark, path)
    offsets = [r[0] for r in acc.select("log_offset").collect()] + [r[0] for r in rej.select("log_offset").collect()]
    distinct = read_table(spark, data_dir(folder), "deposit_json").select("log_offset").distinct().count()
    assert len(offsets) == len(set(offsets)) == distinct


def test_balance_from_json_equals_balance_over_decoded(spark, duck):
    folder = "odd"
    path = dj._decoded_path(spark, data_dir(folder))
    acc = dj.accepted_part(spark, path)
    got = spark_rows(dj.json_balances(acc))
    con = duck(folder)
    rows = con.execute("SELECT DISTINCT log_offset, key, value FROM deposit_json").fetchall()
    totals = {}
    for off, key, value in sorted(rows, key=lambda r: r[0]):
        dec = plain_decode(value)
        if dec is None or key is None:
            continue
        bal = totals.get(key, (None, None, None, 0))[3]
        totals[key] = (dec[0], dec[1], dec[2], bal + dec[3])
    want = sorted(((k, *v) for k, v in totals.items()), key=repr)
    assert got == want


def test_export_shape_and_escaping(spark):
    df = spark.createDataFrame(
        [(1, 'q"b\\s/\b\f\n\r\t\x01\x1fé☃', None, -3)], "id int, name string, at string, amount int"
    )
    text = df.select(deposit_json(F.col("id"), F.col("name"), F.col("at"), F.col("amount"))).first()[0]
    assert text == (
        '{"id":1,"customerName":"q\\"b\\\\s/\\b\\f\\n\\r\\t\\u0001\\u001Fé☃",'
        '"depositedAtTime":null,"amountDeposited":-3}'
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_matches_oracle_and_round_trips(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "deposit_records")
    exported = dj.export_json(log)
    assert_same(exported, duck(folder), dj.DEPOSIT_JSON_EXPORT_SQL)
    back = exported.select("log_offset", decode_deposit_json(F.col("json")).alias("d"))
    assert back.where(~F.col("d.accepted")).count() == 0
    original = log.where(F.col("value").isNotNull()).select(
        "log_offset", "value.id", "value.customer_name", "value.deposited_at", "value.amount_deposited"
    ).distinct()
    decoded = back.select("log_offset", "d.id", "d.customer_name", "d.deposited_at", "d.amount_deposited")
    assert original.exceptAll(decoded).count() == 0 and decoded.exceptAll(original).count() == 0


def test_export_job_writes_text_lines(spark):
    table = dj.deposit_json_export_job(spark, data_dir("sf0.001"))
    lines = spark.read.text(table.inputFiles()[0].rsplit("/", 1)[0] + "_lines")
    assert sorted(r[0] for r in lines.collect()) == sorted(r[0] for r in table.select("json").collect())
