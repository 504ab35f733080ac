import re

from contactflow.llm.quality import judged, keep_good_documents

PROSE = "\n".join(f"The {w} river runs past {w} mills and turns the old wheel of {w} farms." for w in ("north", "south", "east"))
# Texts made up for the test.
TEXTS = [
    None,
    "",
    "   \n\t ",
    "Too short.",
    PROSE,
    PROSE + "\nHome | News | Sport | Contact | About\nAll rights reserved.",
    "\n".join(["Home | News | Sport | Contact | Terms | Help"] * 2 + [f"Item {i} | Price {i} | Cart {i}" for i in range(9)]),
    " ".join(["again"] * 40) + ".",
    " ".join(f"word{i}" for i in range(12)) + ". " + " ".join(f"word{i}" for i in range(12)) + ".",
    " ".join(f"w{i % 11}x{i % 7}" for i in range(400)) + " end \x1c odd\x0bspace ümläut 漢字.",
    PROSE + "\n" + PROSE,
    "a*b #c $d %e &f |g <h> " * 9,
]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        n < 20 or 100 * len(repeated) > 30 * n,
    )


def test_counts_match_plain_python(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc.doc_id: r for r in judged(rows).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text), i
        assert not (r.kept and r.base_failed)


def test_menus_go_and_prose_stays(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in keep_good_documents(spark, rows, "").collect()}
    assert got[4].text == PROSE and got[5].text == PROSE and got[5].words == "x"
    assert 6 not in got and 7 not in got and 11 not in got


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string")).collect() == []
