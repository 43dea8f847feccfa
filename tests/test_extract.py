"""Extraction from made-up pages: every card field, page facts and odd page shapes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.operators import extract, html_pages

from pagegen import page_html

BASE = "https://www.listados.example/Listado.asp?crawl=1&pg=1"
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("crawl_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])


def full_card(i):
    return {
        "title": f"Casa {i} en Coquí", "rooms": f"{i % 5 + 1} Cuartos | 2 Baños", "price": f"${i},000",
        "type1": ", Casa", "type2": "" if i % 3 else None, "location": f"Barrio-X , Villa {i % 4}",
        "link": f"/DetalleListado.asp?ID={i}", "broker_alt": f"Agencia {i} lic. 5" if i % 2 else None,
    }


def expected(card, url=BASE):
    out = dict(card)
    if out.get("link") is not None:
        out["link"] = html_pages.resolve(url, out["link"])
    return tuple(out.get(f) for f in extract.CARD_FIELDS)


def read(html, url=BASE):
    return html_pages.read_page(html, url)


@pytest.mark.parametrize("tbody", [False, True])
def test_full_page(tbody):
    cards = {(r, c): full_card(r * 2 + c) for r in range(1, 16) for c in (1, 2)}
    has_grid, next_url, label, found = read(page_html(cards, tbody=tbody, next_href="?crawl=1&pg=2", selected=1))
    assert has_grid and len(found) == 30
    assert next_url == "https://www.listados.example/Listado.asp?crawl=1&pg=2"
    assert label == "Ultimos Publicados (Más Recientes Primeros)"
    by_slot = {(c[0], c[1]): c[2:] for c in found}
    for slot, card in cards.items():
        assert by_slot[slot] == expected(card)


def test_sixteenth_row_and_short_page():
    cards = {(r, 1): full_card(r) for r in range(1, 16)}
    cards.update({(r, 2): full_card(100 + r) for r in range(1, 4)})
    _, _, _, found = read(page_html(cards, extra_rows=[(16, 1)]))
    assert sorted((c[0], c[1]) for c in found) == sorted(cards)


def test_error_page_and_broken_markup():
    assert read(page_html({(1, 1): full_card(1)}, with_listing=False)) == (False, None, "Relevancia", [])
    assert read("") == (False, None, None, [])
    assert read("<html><body><div id='listing'><table><tr><td>unclosed")[0] is False
    assert read(None, None) == (False, None, None, [])


@pytest.mark.parametrize("missing", ["title", "rooms", "price", "type1", "type2", "location", "link", "broker_alt"])
def test_absent_element_is_null(missing):
    card = full_card(7)
    card["type2"] = "Repo"
    card["broker_alt"] = "Agencia"
    card[missing] = None
    _, _, _, found = read(page_html({(1, 1): card}))
    assert len(found) == 1
    values = dict(zip(extract.CARD_FIELDS, found[0][2:]))
    gone = {missing, "type2"} if missing == "type1" else {missing}  # span{5} needs span{4}
    assert all(values[k] is None for k in gone)
    assert all(v is not None for k, v in values.items() if k not in gone)


def test_empty_elements_are_empty_text():
    card = {"title": "", "rooms": "", "price": "", "type1": "", "type2": "", "location": "", "link": "",
            "broker_alt": ""}
    _, _, _, found = read(page_html({(1, 2): card}))
    assert found[0][2:] == ("", "", "", "", "", "", BASE, "")


def test_text_rules():
    # made-up values with entities, no-break spaces, line breaks and spacing
    card = full_card(1)
    card["title"] = "  Casa&nbsp;con\n\t piscina &amp; terraza  "
    card["raw_title"] = True
    card["location"] = "Condominio-Ñ , Bahía   Serena"
    card["broker_alt"] = '  Agencia "Sol"  '
    _, _, _, found = read(page_html({(1, 1): card}))
    values = dict(zip(extract.CARD_FIELDS, found[0][2:]))
    assert values["title"] == "Casa con piscina & terraza"
    assert values["location"] == "Condominio-Ñ , Bahía Serena"
    assert values["broker_alt"] == '  Agencia "Sol"  '


def test_line_break_in_title():
    card = full_card(1)
    card["title"] = "Casa<br>grande"
    card["raw_title"] = True
    _, _, _, found = read(page_html({(1, 1): card}))
    assert found[0][2] == "Casa\ngrande"


def test_links_resolve_against_page_url():
    card = full_card(3)
    card["link"] = "DetalleListado.asp?ID=3&x=1"
    card["raw_title"] = False
    html = page_html({(1, 1): card}, next_href="https://otro.example/Listado.asp?pg=9")
    _, next_url, _, found = read(html, "https://www.listados.example/dir/Listado.asp?pg=1")
    assert found[0][8] == "https://www.listados.example/dir/DetalleListado.asp?ID=3&x=1"
    assert next_url == "https://otro.example/Listado.asp?pg=9"


def test_sort_label_rules():
    look_alike = ["Ultimos Publicados (Mas Recientes Primeros)", "Precio"]
    assert read(page_html({}, sort_options=look_alike))[2] == "Ultimos Publicados (Mas Recientes Primeros)"
    assert read(page_html({}, sort_options=look_alike, selected=1))[2] == "Precio"
    assert read("<select id='jumpMenu'></select>")[2] is None
    assert read("<select id='other'><option selected>x</option></select>")[2] is None
    assert read("<select id='jumpMenu'><option>  a \n b </option><option selected>c</select>")[2] == "c"


def test_no_next_link_on_last_page():
    assert read(page_html({(1, 1): full_card(1)}))[1] is None


def test_parse_pages_in_spark(spark):
    cards = {(r, c): full_card(r + c) for r in range(1, 16) for c in (1, 2)}
    rows = [
        (1, 10, 1, BASE, page_html(cards, next_href="?pg=2", selected=1)),
        (2, 10, None, BASE, page_html({(1, 1): full_card(1)}, with_listing=False)),
        (3, 10, 3, BASE, ""),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    parsed = extract.parse_pages(pages).collect()
    by_id = {r["page_id"]: r for r in parsed}
    assert len(by_id[1]["cards"]) == 30 and by_id[1]["has_grid"]
    assert by_id[2]["cards"] == [] and not by_id[2]["has_grid"] and by_id[2]["page_no"] is None
    cards_df = extract.explode_cards(extract.parse_pages(pages))
    assert cards_df.count() == 30
    assert set(cards_df.columns) >= {"crawl_id", "page_id", "page_no", "row_no", "col_no", *extract.CARD_FIELDS}


def test_markup_variants():
    # made-up fragments exercising the tokenizer
    root = html_pages.parse_html(
        "<DIV ID=a Class='x y'><!-- <div id=b> --><script>if (a<b) document.write('</div>');</script>"
        "<img alt=\"a > b\" alt=\"second\"><a href=/p?x=1&amp;y=2>t</a><p>one<p>two</DIV>"
    )
    div = html_pages.find_first(root, ident="a")
    assert div.tag == "div" and div.attrs["class"] == "x y"
    assert html_pages.find_first(root, ident="b") is None
    img = html_pages.find_first(root, tag="img")
    assert img.attrs["alt"] == "a > b"
    assert html_pages.find_first(root, tag="a").attrs["href"] == "/p?x=1&y=2"
    assert [html_pages.text_of(p) for p in div.children if getattr(p, "tag", None) == "p"] == ["one", "two"]
    assert html_pages.text_of(div) == "tonetwo"  # descendant text is joined as is


def test_unclosed_cells_and_rows():
    root = html_pages.parse_html("<table><tr><td>a<td>b<tr><td>c</table><span>after</span>")
    table = html_pages.find_first(root, tag="table")
    rows = [c for c in table.children if isinstance(c, html_pages.Element)]
    assert [len([d for d in r.children if isinstance(d, html_pages.Element)]) for r in rows] == [2, 1]
    assert html_pages.find_first(root, tag="span") in root.children


def test_facts_only_parse_matches_full_parse():
    cards = {(r, c): full_card(r * 2 + c) for r in range(1, 16) for c in (1, 2)}
    html = page_html(cards, next_href="?pg=2", selected=1)
    full = read(html)
    facts = html_pages.read_page(html, BASE, with_cards=False)
    assert facts == (full[0], full[1], full[2], [])


def test_arbitrary_web_pages_give_no_cards(spark):
    from conftest import table_dir

    web = spark.read.parquet(f"{table_dir('sf0.01')}/pages.parquet").select(
        "page_id", F.lit(0).cast("bigint").alias("crawl_id"), F.lit(None).cast("int").alias("page_no"), "url", "html")
    parsed = extract.parse_pages(web)
    assert parsed.count() == web.count()
    assert parsed.where("size(cards) > 0 OR has_grid").count() == 0


def test_workers_get_few_pages_at_a_time_and_each_once(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>", "note")], "page_id bigint, url string, html string, note string")
    parsed = extract.parse_pages(pages).where("NOT has_grid AND next_url IS NULL").select("page_id", "sort_label")
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "InArrow" not in plan
    assert [tuple(r) for r in parsed.collect()] == [(1, None)]
