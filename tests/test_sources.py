import pytest

from ordermill.sources.files import read_csv_inferred, read_csv_strings, read_csv_typed
from ordermill.sources.html import links_of


@pytest.mark.parametrize("read", [read_csv_strings, read_csv_inferred, lambda spark, path: read_csv_typed(spark, path, "id INT, text STRING")])
def test_quotes_commas_and_padding_survive(spark, tmp, read):
    values = ['say "hi", you', "  padded  ", "a,b", '"']
    (spark.createDataFrame([*enumerate(values)], "id INT, text STRING").coalesce(1).write
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp}/csv"))
    assert [row.text for row in read(spark, f"{tmp}/csv").orderBy("id").collect()] == values


def test_comment_inside_an_anchor_leaves_no_single_text():
    assert links_of("<a href=x>a<!-- c -->b</a><a href=y>c</a>") == [("x", None), ("y", "c")]
