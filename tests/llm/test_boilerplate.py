from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm import boilerplate


def test_visible_lines(spark):
    html = "<html><head><style>p{}</style><title>T &amp; U</title></head><body><!-- x\ny --><P class=a>one <b>two</b><br/> three</P><script>var t='</p>';</script>  <div> </div>four\n five"
    row = spark.createDataFrame([(html, "HTTPS://u:p@Www.A.example:80/x?y"), (None, "nothing")], "html string, url string")
    got = row.select(boilerplate.lines_of(F.col("html")), boilerplate.host_of(F.col("url"))).collect()
    assert list(map(tuple, got)) == [(["T &amp; U", "one two", "three", "four", "five"], "www.a.example"), (None, None)]


def test_matches_a_plain_count(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", boilerplate.host_of(F.col("url")).alias("host"), boilerplate.lines_of(F.col("html")).alias("lines")).collect()
    pages = Counter(r.host for r in rows)
    held = Counter((r.host, line) for r in rows for line in set(r.lines))
    common = {k for k, n in held.items() if n >= 3 and n > 0.1 * pages[k[0]]}
    assert common
    want = sorted((r.page_id, "\n".join(x for x in r.lines if (r.host, x) not in common)) for r in rows)
    assert sorted((r.page_id, r.text) for r in boilerplate.drop_site_lines_job(spark, folder).collect()) == want


def test_odd_rows(spark):
    rows = [(1, None, ["a"]), (2, None, ["a"]), (3, None, ["a"]), (4, "h", None), (5, "h", ["a", None, "b"]), (5, "h", ["a", "a"]), (None, "h", ["a"]), (6, "i", ["a"])]
    pages = spark.createDataFrame(rows, "page_id long, site string, text array<string>")
    got = {(r.page_id, r.n_lines, r.n_dropped, r.text) for r in boilerplate.drop_site_lines(pages, "page_id", "site", "text").collect()}
    assert got == {(1, 1, 0, "a"), (2, 1, 0, "a"), (3, 1, 0, "a"), (4, 0, 0, ""), (5, 3, 2, "b"), (5, 2, 2, ""), (None, 1, 1, ""), (6, 1, 0, "a")}
    assert boilerplate.drop_site_lines(pages.limit(0), "page_id", "site", "text").count() == 0
