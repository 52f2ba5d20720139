import re

from premia.llm import repeated_passages as rp

from .conftest import ODD_TEXTS, sha


def brute(rows):
    """Every window of every document compared with all windows of earlier documents."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            seen.setdefault(tuple(words[i][k:k + 50]), i)
    for i, found in words.items():
        gone = {k + j for k in range(len(found) - 49) if seen[tuple(found[k:k + 50])] < i for j in range(50)}
        out[i] = (len(found), len(gone), sha(" ".join(x for k, x in enumerate(found) if k not in gone)))
    return out


def test_removal_equals_comparing_all_windows(docs, prose):
    passage, other = prose(70, 1), prose(50, 2)
    texts = [prose(30, 3) + " " + passage + "\n" + prose(10, 4), passage, passage + " " + passage, other, other + " x",
             prose(49, 5), prose(49, 5), prose(80, 6) + " " + other + " " + passage[:200] + passage, "word " * 60,
             "word " * 300, prose(400, 7), prose(400, 7).replace("a", "b", 1)]
    rows = list(enumerate(texts + ODD_TEXTS))[::-1]
    got = {r.doc_id: r[1:] for r in rp.passage_report(docs(rows)).collect()}
    assert got == brute(rows)
    assert rp.passage_report(docs([])).count() == 0
