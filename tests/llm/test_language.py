import random

from panelcast.llm.language import identify, train

# Made-up words in the manner of two languages.
STEMS = {"en": ["the", "with", "thing", "shower", "would"], "de": ["der", "schön", "zwölf", "nicht", "straße"]}
SCHEMA = "page_id long, url string, html string, lang string, host int"


def prose(draw, lang, n=40):
    return " ".join(draw.choice(STEMS[lang]) + draw.choice(["", "s", "en"]) for _ in range(n))


def test_evidence_is_weighed(spark):
    draw = random.Random(1)
    names = [draw.choice(["en", "de"]) for _ in range(200)]
    model = train([prose(draw, n) for n in names], names)
    page = lambda text, declared: f'<html lang="{declared}"><head><style>der der der</style></head><p>{text}</p></html>'
    rows = [(i, f"http://a{i % 9}.org/x", page(prose(draw, n), "en"), None, 0) for i, n in enumerate(names)]
    rows += [(1000 + i, "http://b.c.net/", page(prose(draw, "de"), "de-AT"), None, 0) for i in range(20)]
    rows += [(2000, "http://b.c.net/2", "", None, 0), (2001, None, None, None, 0), (None, "x", "<p>", None, 0),
             (2002, "http://q.de/", None, None, 0), (2003, "http://q2.org/de/1", page("", "de"), None, 0),
             (2004, "http://a.org/", page(prose(draw, "de", 40_000), "en"), None, 0)]
    got = {r.page_id: r for r in identify(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert len(got) == len(rows) and all(0.5 <= r.probability <= 1.0001 for r in got.values())
    assert sum(got[i].lang == n for i, n in enumerate(names)) >= 198
    assert {got[i].lang for i in (1000, 2000, 2002, 2003, 2004)} == {"de"}
    assert identify(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_no_known_language(spark):
    pages = spark.createDataFrame([(1, "http://a.de/", '<html lang="de"><p>der die das', None, 0), (2, None, None, None, 0)], SCHEMA)
    assert {tuple(r) for r in identify(pages, train([], [])).collect()} == {(1, None, None, "de"), (2, None, None, None)}
