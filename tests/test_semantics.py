"""Hand-worked cases that pin the exact rules, on small inputs built here.

All company names, phone numbers and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal
from pyspark.sql import functions as F

from sourcemill.functions import jsonx
from sourcemill.functions.text import search_tokens, strip_accents
from sourcemill.operators import members, model_compare, pages, search
from sourcemill.functions.times import moment
from sourcemill.operators.page_reader import MemberListReader, ProfileReader
from sourcemill.operators.identity import normalise_name, website_domain
from sourcemill.sources import side_files

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def profile_html(rows: list[tuple[str, str]]) -> str:
    cells = "".join(
        f'<tr><td><font color="#123456"><strong>{label}</strong></font></td><td>:</td><td>{value}</td></tr>'
        for label, value in rows
    )
    return f"<html><body><table>{cells}</table></body></html>"


def test_profile_reader_forgives_unclosed_and_stray_tags():
    label = "<font color=red><strong> Te<i>l </i></strong> x <strong>no</strong></font>"
    page = f"<table></span><tr><td>{label}<td>:</td></td><td>1 <b>2\n 3</tr><tr><td>{label}</td></tr><p>d"
    assert ProfileReader().read(page).pairs() == [("Tel", "1 2 3")]


def test_member_reader_takes_every_field_of_a_card():
    info = '<div class="contact-info"><i class="bi {}"></i><span class="contact-info-text">{}</span></div>'
    infos = "".join(
        info.format(icon, text)
        for icon, text in [("bi-telephone-fill", "1"), ("bi-telephone-fill", "2"), ("bi-geo-alt", " Road 3 "), ("bi-globe", '<a href=" http://a.example ">a</a>')]
    )
    card = f'<div class="vstack"><div class="company-name"><span>Acme (99-X)</span></div><div class="contact-section">{infos}</div></div>'
    pager = '<ul class="pagination"><li><a class="page-link">2</a><a class="page-link">12</a><a class="page-link">Next</a></ul>'
    page = MemberListReader().read(f'<p>x\n{card}<div class="vstack"><span>no name</span></div>{pager}')
    assert page.total_pages == 12
    assert page.named_cards() == [{"raw_name": "Acme (99-X)", "phone": "2", "address": "Road 3", "website": "http://a.example", "raw_html": card}]


def test_registration_split_cases(spark):
    names = [
        "Acme (MY) Bhd (2020001 (99-V))",
        "Acme ((99-X))",
        "Acme (LLP001)",
        "Acme (12/34)",
        "Acme (ISO 9001)",
        "Acme (Malaysia)",
        "Acme (R12/06)",
        "Acme 99-X)",
        "Acme ()",
    ]
    df = spark.createDataFrame([(n,) for n in names], "raw_name string")
    got = [(r.company_name, r.registration_no) for r in members.with_registration(df, "raw_name").collect()]
    assert got == [
        ("Acme (MY) Bhd", "2020001 (99-V)"),
        ("Acme", "99-X"),
        ("Acme", "LLP001"),
        ("Acme", "12/34"),
        ("Acme", "ISO 9001"),
        ("Acme (Malaysia)", None),
        ("Acme (R12/06)", None),
        ("Acme 99-X)", None),
        ("Acme ()", None),
    ]


def listing_page(ids: list[str]) -> str:
    links = "".join(f'<li><a href="mem_profile.php?id={i}&amp;page=1&amp;lang=en">x</a></li>' for i in ids)
    return f"<html><head><title>Gears | Directory</title></head><body><ul>{links}</ul></body></html>"


def test_absolute_profile_links_do_not_count(spark):
    html = '<a href="https://other.example/mem_profile.php?id=9&amp;page=1&amp;lang=en">ad</a>' + listing_page(["5"])
    df = spark.createDataFrame([("l.html", T0, "007", 0, html)], "path string, fetched_at timestamp, category_id string, page_no int, html string")
    assert [r.profile_id for r in pages.profile_links(df).collect()] == ["5"]


def test_category_index_file_round_trip(spark, scratch_dir):
    index = spark.createDataFrame([("Pumps", "009"), ("Gears", "007")], "label string, category_id string")
    side_files.write_category_index(index, f"{scratch_dir}/index")
    text = spark.read.text(f"{scratch_dir}/index").first()[0]
    assert text == '{"Gears":"007","Pumps":"009"}'
    back = sorted(tuple(r) for r in side_files.read_category_index(spark, f"{scratch_dir}/index").collect())
    assert back == [("Gears", "007"), ("Pumps", "009")]


def test_stub_pages_are_flagged(spark):
    stub = '<meta http-equiv = "refresh" content="0">'
    df = spark.createDataFrame([(stub,), (stub + "x" * 600,), ("",), (None,)], "html string")
    got = [r[0] for r in df.select(pages.failure_reason(F.col("html"))).collect()]
    assert got == ["redirect_stub", None, "html_empty", "html_missing"]


def test_json_filters_group_regardless_of_key_order(spark):
    df = spark.createDataFrame([('{"a":1,"b":2}',), ('{"b":2, "a":1}',), ('{"a":[1,2]}',), ('{"a":[2,1]}',)], "f string")
    got = [r[0] for r in df.select(jsonx.canonical(F.col("f"))).collect()]
    assert got[0] == got[1] == '{"a":1,"b":2}' and got[2] != got[3]


def test_trigram_similarity_examples(spark):
    names = spark.createDataFrame([("acme precision",)], "name string")
    firms = spark.createDataFrame(
        [(1, "Precision Acme", "precision acme", None), (2, "Acme Precison", "acme precison", None), (3, "Zenith", "zenith rubber", None)],
        "id long, legal_name string, name_normalized string, deleted_at timestamp",
    )
    got = {r.id: r.sim for r in search.fuzzy_candidates(names, firms).collect()}
    assert got == {1: 1.0, 2: 12 / 17}


def runs_frame(spark, rows):
    schema = "company_name string, model string, gate_result string, company_type string, cost_usd decimal(12,8), passed_terms array<string>"
    return spark.createDataFrame(rows, schema)


def test_contested_terms_count_occurrences_not_models(spark):
    rows = [
        ("A", "m1", "passed", None, None, ["x", "y"]),
        ("A", "m2", "passed", None, None, ["x"]),
        ("B", "m1", "passed", None, None, ["x", "x"]),
        ("B", "m2", "passed", None, None, []),
        ("C", "m1", "passed", None, None, ["x", "x"]),
        ("C", "m2", "passed", None, None, ["x"]),
    ]
    got = {r.company_name: r.n_contested_terms for r in model_compare.contested_terms(runs_frame(spark, rows)).collect()}
    assert got == {"A": 1, "B": 0, "C": 1}


def test_cost_projection_uses_unrounded_average(spark):
    schema = (
        "model string, gate_result string, gate_result_note string, n_passed int, n_below int, n_unmatched int, "
        "input_tokens int, output_tokens int, reasoning_tokens int, cost_usd decimal(12,8)"
    )
    df = spark.createDataFrame(
        [("m", "passed", None, 0, 0, 0, 2, 1, 0, Decimal("0.001")), ("m", "api_error", None, 0, 0, 0, 3, 1, 0, None)], schema
    )
    r = model_compare.model_summary(df).first()
    assert (r.avg_input_tokens, r.avg_cost_usd, r.projected_5400_usd, r.cost_unknown_rows) == (3, Decimal("0.00100000"), Decimal("5.40"), 1)


def test_accents_and_identity_keys(spark):
    df = spark.createDataFrame(
        [("Công ty TNHH Đức Ørsted Straße Co., Ltd", "WWW.Example.COM:8080/x"), ("JSC", None), ("Acme Manufacturing Co.", "https://user@www.acme.example/")],
        "name string, site string",
    )
    got = [tuple(r) for r in df.select(normalise_name(F.col("name")), website_domain(F.col("site"))).collect()]
    assert got == [("duc orsted strasse", "example.com"), (None, None), ("acme", "acme.example")]
    assert df.select(strip_accents(F.lit("Đức Ø ß é"))).first()[0] == "Duc O ss e"
    assert df.select(search_tokens(F.lit("Ácme-Gears acme 2"))).first()[0] == ["acme", "gears", "2"]


def test_kana_with_and_without_a_composed_mark_are_one_token(spark):
    df = spark.createDataFrame([("\u30ac",), ("\u30ab\u3099",)], "name string")
    assert [r[0] for r in df.select(search_tokens(F.col("name"))).collect()] == [["\u30ab"], ["\u30ab"]]


def test_a_moment_does_not_follow_the_drivers_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Ho_Chi_Minh")
    time.tzset()
    try:
        assert spark.range(1).select(moment(dt.datetime(2024, 1, 31, 12)).cast("string")).first()[0] == "2024-01-31 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_projected_cost_is_rounded_once(spark):
    """27 runs of 0.000175 in all: 5,400 would cost 0.035, which rounds to 0.04."""
    costs = [Decimal("0.00000648")] * 26 + [Decimal("0.00000652")]
    columns = "model string, gate_result string, gate_result_note string, n_passed int, n_below int, n_unmatched int, input_tokens int, output_tokens int, reasoning_tokens int, cost_usd decimal(12,8)"
    runs = spark.createDataFrame([("m", None, None, 0, 0, 0, 0, 0, 0, c) for c in costs], columns)
    assert sum(costs) == Decimal("0.000175")
    assert model_compare.model_summary(runs).first()["projected_5400_usd"] == Decimal("0.04")
