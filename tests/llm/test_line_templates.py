"""Recurring line templates are dropped from all but their first document."""

from carestrata.llm.line_templates import drop_recurring_lines

NOTICE = "This page was last changed on {} by the editor of the day"


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, key int, line string")
    out = drop_recurring_lines(docs, dropped_col="n", **options)
    assert out.columns == [*docs.columns, "n"]
    return {r.doc_id: (r.text, r.n) for r in out.collect()}


def doc(i, text):
    return i, text, "x", 1, "clash"


def test_fields_with_digits_and_other_variable_fields(spark):
    people = ["Ada", "Berta", "Carl", "Dora"]
    own = ["tea is grown in hills", "my boat needs new paint soon", "we sing on sundays", "snow fell all night long here"]
    rows = [doc(i, "\n".join([own[i], NOTICE.format(f"{i + 3} May"),
                              f"We thank our reader {people[i]} for this most welcome contribution to the paper"]))
            for i in range(4)]
    got = cleaned(spark, rows)
    assert got[0] == (rows[0][1], 0)
    for i in (1, 2, 3):
        assert got[i] == (rows[i][1].split("\n")[0], 2)


def test_rare_and_short_lines_stay(spark):
    rows = [doc(i, f"The end.\nonly {'pqrst'[i]} says {'vwxyz'[i]}") for i in range(5)]
    rows += [doc(10 + i, "a line that two documents share is no template") for i in range(2)]
    assert {k: v[0] for k, v in cleaned(spark, rows).items()} == {r[0]: r[1] for r in rows}


def test_long_lines_recur_from_two_documents_on(spark):
    long = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "stuvwxyz")
    rows = [doc(0, "one\n" + long), doc(1, "two\n" + long), doc(2, long.replace("cs", "sc") + "\nthree")]
    assert cleaned(spark, rows[:2]) == {0: (rows[0][1], 0), 1: ("two", 1)}
    assert cleaned(spark, rows[1:]) == {1: (rows[1][1], 0), 2: ("three", 1)}


def test_rare_variants_of_a_recurring_line_go(spark):
    notice = "please read the terms of use before you copy any of our pages"
    rows = [doc(i, f"{w} is mine\n{notice}") for i, w in enumerate(["tea", "jam", "ham"], 1)]
    rows += [doc(8, "egg is mine\n" + notice.replace("copy", "print")), doc(9, "please read the terms of my will and then go home at once dear")]
    assert {k: v[1] for k, v in cleaned(spark, rows).items()} == {1: 0, 2: 1, 3: 1, 8: 1, 9: 0}
    # The variant comes first: its document keeps the template.
    rows[3] = doc(0, rows[3][1])
    assert {k: v[1] for k, v in cleaned(spark, rows).items()} == {0: 0, 1: 1, 2: 1, 3: 1, 9: 0}


def test_variants_that_differ_in_different_places_are_one_template(spark):
    words = "all prices are in euros and do not include the cost of delivery".split()
    rows = [doc(i, " ".join([*words[:i + 4], "x" * (i + 1), *words[i + 5:]])) for i in range(5)]
    assert {k: v[1] for k, v in cleaned(spark, rows).items()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1}


def test_short_lines_of_many_documents_go(spark):
    rows = [doc(i, f"{'abcdefghijkl'[i]} is here\nRead more\nPage {i}\n{i}") for i in range(12)]
    got = cleaned(spark, rows)
    assert got[0] == (rows[0][1], 0)
    assert all(got[i] == (f"{'abcdefghijkl'[i]} is here\n{i}", 2) for i in range(1, 12))


def test_odd_rows(spark):
    same = "a whole text that occurs again and again"
    rows = [doc(1, None), doc(2, ""), doc(3, "\n\n"), doc(4, same), doc(5, same), doc(6, same + "\n" + same), doc(7, "x " * 50000)]
    got = cleaned(spark, rows)
    assert got[1] == (None, 0) and got[2] == ("", 0) and got[3] == ("\n\n", 0) and got[4] == (same, 0)
    assert got[5] == ("", 1) and got[6] == ("", 2) and got[7][1] == 0
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, key int, line string")
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_rows_of_numbers_and_brackets_stay(spark):
    rows = [doc(i, f"{i} 18 3{i}\n}}\n12.5% | 3 | {i}") for i in range(12)]
    assert {k: v for k, v in cleaned(spark, rows).items()} == {r[0]: (r[1], 0) for r in rows}


def test_copies_can_be_left_whole(spark):
    lines = [" ".join(f"{a}{b}" for b in "abcdefghijkl") + f" ends {a} times" for a in "mnopqrstuv"]
    rows = [doc(i, "\n".join([*lines[:9], f"only {'xyz'[i]} has this one line"])) for i in range(3)] + [doc(5, lines[0] + "\nand more")]
    assert {k: v[1] for k, v in cleaned(spark, rows).items()} == {0: 0, 1: 9, 2: 9, 5: 1}
    assert {k: v[1] for k, v in cleaned(spark, rows, spare_copies=0.8).items()} == {0: 0, 1: 0, 2: 0, 5: 1}
