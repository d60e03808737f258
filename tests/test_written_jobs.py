"""Jobs that write tables, run twice, and operators on small rows with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from sourcemill.operators import enrichment, members, pages, search
from sourcemill.plans import ingest_jobs, supplier_record_jobs
from sourcemill.sources.tables import read_table, table_path

AS_OF = dt.datetime(2024, 1, 31)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_certificate_types_are_rewritten_once(spark, scratch_dir):
    source, first, second = (f"{scratch_dir}/{name}" for name in ("source", "first", "second"))
    rows = [(1, "iso 9001", None), (2, "ISO_9001", None), (3, "ISO 9001:2015", None), (4, "ul-508a", AS_OF), (5, "ISO 9001:2015", None)]
    spark.createDataFrame(rows, "id long, cert_type string, updated_at timestamp_ntz").write.parquet(table_path(source, "firm_certs"))
    unlisted = supplier_record_jobs.run_certificate_types(spark, source, first, AS_OF)
    assert rows_of(unlisted) == [("ISO 9001:2015", 2)]
    assert rows_of(read_table(spark, first, "firm_certs")) == [(1, "ISO_9001", AS_OF), (2, "ISO_9001", None), (3, "ISO 9001:2015", None), (4, "UL508A", AS_OF), (5, "ISO 9001:2015", None)]
    assert rows_of(read_table(spark, first, "audit_log").select("row_id", "old_value", "new_value")) == [(1, "iso 9001", "ISO_9001"), (4, "ul-508a", "UL508A")]
    supplier_record_jobs.run_certificate_types(spark, first, second, AS_OF)
    assert rows_of(read_table(spark, second, "firm_certs")) == rows_of(read_table(spark, first, "firm_certs"))
    assert read_table(spark, second, "audit_log").isEmpty()


def test_supplier_sources_keep_their_ids(spark, data_dir, scratch_dir):
    source, first, second = f"{data_dir}/odd", f"{scratch_dir}/first", f"{scratch_dir}/second"
    supplier_record_jobs.run_supplier_sources(spark, source, first, AS_OF)
    supplier_record_jobs.run_supplier_sources(spark, source, second, AS_OF, last_dir=first)
    for name in ("sources", "firm_sources"):
        assert rows_of(read_table(spark, second, name)) == rows_of(read_table(spark, first, name))
    sources, links = read_table(spark, first, "sources"), read_table(spark, first, "firm_sources")
    assert sources.select("url").distinct().count() == sources.select("id").distinct().count() == sources.count() > 0
    named = links.join(sources, links.source_id == sources.id).select("company_id", "url", "source_type", "companies_found")
    assert rows_of(named) == rows_of(supplier_record_jobs.supplier_sources(spark, source))


def test_category_index_is_written_as_one_sorted_object(spark, data_dir, scratch_dir):
    found = ingest_jobs.run_category_index(spark, f"{data_dir}/odd", f"{scratch_dir}/index")
    assert rows_of(found) == rows_of(ingest_jobs.category_index(spark, f"{data_dir}/odd"))
    written = spark.read.text(f"{scratch_dir}/index").collect()
    assert len(written) == 1 and list(json.loads(written[0][0])) == sorted(json.loads(written[0][0]))


def test_category_links_with_other_attributes(spark):
    link = 'href="search_category.php?id={}&amp;start={}"'
    html = (
        f'<a {link.format("01", 0)}>Casting (12)</a><a class="c" {link.format("2", 0)} title="x">Moulds</a><a\n{link.format("3", 0)}> Dies </a>'
        f'<a {link.format("4", 30)}>Page 2</a><abbr {link.format("5", 0)}>no link</abbr><a data-{link.format("6", 0)}>no link</a><a {link.format("7", 0)}> (3)</a>'
    )
    found = pages.category_links(spark.createDataFrame([("p", AS_OF, html)], "path string, fetched_at timestamp_ntz, html string"))
    assert rows_of(found.select("category_id", "label")) == [("01", "Casting"), ("2", "Moulds"), ("3", "Dies")]


def test_typed_capability_parameters(spark):
    docs = [
        '{"press_capacity_tonnes": 900, "machine_brands": [], "tolerance_mm": 0.05, "tooling_inhouse": true}',
        '{"press_capacity_tonnes": 900.0, "machine_count": 2.5, "machine_brands": ["A", "B"]}',
        '{"press_capacity_tonnes": "900", "press_tonnage_max": 799, "machine_brands": ["A", 1], "tooling_inhouse": "yes"}',
        '{"press_capacity_tonnes": 99999999999, "machine_brands": null}',
        "not json",
        None,
    ]
    found = search.parameter_facets(spark.createDataFrame(list(enumerate(docs)), "id long, parameters string")).orderBy("id").collect()
    assert [r.press_capacity_tonnes for r in found] == [900, 900, None, None, None, None]
    assert [r.machine_brands for r in found] == [[], ["A", "B"], None, None, None, None]
    assert [r.large_tonnage for r in found] == [True, True, False, None, None, None]
    assert found[0].tolerance_mm == Decimal("0.05") and found[0].tooling_inhouse and found[1].machine_count is None and found[2].tooling_inhouse is None


def test_capabilities_equal_a_plain_search_in_texts_of_any_length(spark):
    phrases = [("CNC", "CNC milling"), ("CNC", "milling"), ("Die", "die"), ("Die", "Die-casting, zinc"), ("Épée", "épée"), ("none", "!?")]
    texts = [None, "", "Milling", "Die casting: ZINC die", "x " * 300 + "«CNC -- Milling»", "word, " * 100_000 + "cnc milling die casting zinc", "epee ÉPÉE"]
    wanted = []
    for number, text in enumerate(texts):
        tokens = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text or "")]
        for term in {term for term, _ in phrases}:
            keys = {tuple(re.findall(r"[^\W_]+", p.lower())) for t, p in phrases if t == term} - {()}
            hits = [(i, -len(k)) for k in keys for i in range(len(tokens)) if tuple(t[0] for t in tokens[i : i + len(k)]) == k]
            if hits:
                at, length = min(hits)
                wanted.append((number, term, text[tokens[at][1] : tokens[at - length - 1][2]], len(hits)))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert rows_of(enrichment.tag_capabilities(rows, spark.createDataFrame(phrases, "term string, phrase string"))) == sorted(wanted, key=repr)


def test_gates_follow_terms_quotes_and_confidence(spark):
    def run(number, text, *passed, gate="passed"):
        items = [{"term": t, "quote": q, "confidence": c} for t, q, c in passed]
        return number, text, json.dumps({"capabilities_passed": items[:1], "capabilities_below": items[1:]}), gate

    rows = [
        run(1, "we do milling", ("Milling", "milling", 0.7), ("Milling", "we do", 0.5), ("Turning", "we do", 0.9)),
        run(2, "we do milling", ("Milling", "Milling", 0.9), ("Milling", "milling", 0.69)),
        run(3, None, ("Milling", "milling", 0.9)),
        run(4, "milling", ("Milling", "milling", 0.9), gate="api_error"),
        run(5, "milling"),
    ]
    runs = spark.createDataFrame(rows, "id long, input_text string, parsed_capabilities string, gate_result string")
    found = enrichment.gate_assignments(runs, spark.createDataFrame([("Milling",)], "name string"))
    assert rows_of(found) == [(1, 1, 1, 1, "passed"), (2, 0, 1, 1, "below_threshold"), (3, 0, 0, 1, "no_signal"), (4, 1, 0, 0, "api_error"), (5, 0, 0, 0, "no_signal")]


def test_text_search_needs_every_token(spark):
    rows = [(i, f"Steel {i}", None, None) for i in range(30)] + [(40, "Thép Việt", ["Viet Steel"], None), (41, "Viet Steel", None, AS_OF)]
    firms = spark.createDataFrame(rows, "id long, legal_name string, aliases array<string>, deleted_at timestamp_ntz")
    found = rows_of(search.text_search(firms, spark.createDataFrame([("steel",), ("steel viet",), ("VIỆT thep",), ("gone",), ("!",)], "query string")))
    assert [r[1] for r in found if r[0] == "steel"] == sorted(range(20), key=lambda i: repr(("steel", i)))
    assert [r for r in found if r[0] != "steel"] == [("VIỆT thep", 40, "Thép Việt"), ("steel viet", 40, "Thép Việt")]


def test_zero_result_searches_group_equal_filters(spark):
    old = AS_OF - dt.timedelta(days=30)
    rows = [("a", '{"x":1,"y":2}', 0, AS_OF), ("a", '{"y": 2, "x": 1}', 0, AS_OF), ("a", None, 0, AS_OF), ("b", None, 3, AS_OF), ("c", None, 0, old), (None, None, None, AS_OF)]
    searches = spark.createDataFrame(rows, "query_text string, filters string, results_count int, created_at timestamp_ntz")
    assert list(map(tuple, search.zero_result_searches(searches, AS_OF).collect())) == [("a", '{"x":1,"y":2}', 2), ("a", None, 1)]


def test_last_card_of_a_registration_wins(spark):
    cards = spark.createDataFrame([(1, 2, "R1", "old"), (2, 1, "R1", None), (1, 3, "R2", "only")], "page_no long, pos long, registration_no string, phone string")
    assert rows_of(members.last_cards(cards).select("registration_no", "phone")) == [("R1", None), ("R2", "only")]
