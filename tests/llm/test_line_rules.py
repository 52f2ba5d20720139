import re
from collections import Counter

from premia.llm import line_rules

from .conftest import ODD_TEXTS


def measures(text):
    """The measures of a text, by a plain reading."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_equal_a_plain_reading(docs, prose):
    texts = ODD_TEXTS + [prose(200, 1) + "\nend #1 | x\nend #1 | x\n \n \n", "a b c d a b c e b c d " * 3 + prose(60, 2)]
    rows = {r.doc_id: r for r in line_rules.judge_documents(docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i][1:7] == measures(text), text
    assert line_rules.judge_documents(docs([])).count() == 0


def test_common_lines_go_and_depleted_documents_are_rejected(docs, prose):
    banner = "Sign in 12 " + prose(30, 99)
    texts = [(i, f"{banner}\n{prose(80, i)}\n{prose(5, i + 900)}", "a") for i in range(30)]
    texts += [(100 + i, f"{banner}\n{banner.replace('12', '77')}\n{banner}\n{prose(20, i + 500)}", "a") for i in range(3)]
    texts += [(200 + i, f"{banner}\n{prose(80, i + 200)}", "b") for i in range(5)]   # too few there to be common
    texts += [(300 + i, prose(90, 300), "a") for i in range(40)]                     # copies count once
    table = docs(texts)
    kept = {r.doc_id: r.text for r in line_rules.clean_documents(table).collect()}
    assert set(kept) == {i for i, *_ in texts} - {100, 101, 102}
    assert kept[0].startswith("Sign in") and kept[5] == texts[5][1].split("\n", 1)[1]
    assert kept[200].startswith("Sign in") and kept[330] == texts[-1][1]
    assert line_rules.clean_documents(table).columns == table.columns
