"""The personal data in these texts is made up for the tests."""

import re

from premia.llm import surrogates

from .conftest import ODD_TEXTS


def test_surrogates_keep_form_distinctness_and_references(docs, prose):
    people = [f"user{i}.x@mail{i % 5}.example.com" for i in range(40)]
    texts = [f"{p} wrote {prose(5, i)} to {people[(i + 1) % 40]}, {p}." for i, p in enumerate(people)]
    odd = ["+1 (499) 555-6503 or 4785380592391139$$$", "ip 8.196.197.208 and 10.0.0.1.", "Mrs. Anna Smith met Mr. Brown, Г-жа Анна Иванова",
           "123-45-6789", "nothing 12 here, 2020-01-02"]
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs(texts + odd + ODD_TEXTS), "key").collect()}
    mail = re.compile(surrogates.PATTERNS["email"])
    pairs = {}
    for i, text in enumerate(texts):
        old, new = mail.findall(text), mail.findall(rows[i].text)
        assert mail.split(text) == mail.split(rows[i].text) and len(old) == len(new) == rows[i].n_replaced == 3
        for a, b in zip(old, new):
            assert pairs.setdefault(a, b) == b and b.endswith(".com") and len(a) == len(b)
    assert len(set(pairs.values())) == len(pairs) == 40 and not set(pairs) & set(pairs.values())
    got = [rows[40 + i].text for i in range(len(odd))]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} or \d{16}\$\$\$", got[0]) and "499" not in got[0][:9]
    assert re.fullmatch(r"ip (\d+\.){3}\d+ and (\d+\.){3}\d+\.", got[1]) and "8.196.197.208" not in got[1]
    female = surrogates.GIVEN["latin", True]
    name = re.fullmatch(r"Mrs\. (\w+) [A-Z][a-z]{4} met Mr\. [A-Z][a-z]{4}, Г-жа (\w+) [А-Я][а-я]+", got[2])
    assert name and name[1] in female and name[2] in surrogates.GIVEN["cyrillic", True] and "Smith" not in got[2]
    assert got[3] != odd[3] and got[4] == odd[4]
    assert [rows[45 + i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert surrogates.replace_personal_data(docs([]), "key").count() == 0


def test_clashing_draws_are_repeated(spark):
    values = spark.createDataFrame([(f"{a}{b}@x.de",) for a in "aeiou" for b in "aeio"], "value string")
    rows = surrogates.draw_surrogates(values, "key").collect()  # most draws clash among so few values
    assert len({r.value for r in rows}) == len({r.surrogate for r in rows}) == 20


def test_short_names_that_are_all_taken_get_longer_surrogates(spark):
    names = [f"Mr {a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]  # every name of this form
    others = ["Mr Παππάς", "Mr Łł", "Г-н Юрий"]
    values = spark.createDataFrame([(v,) for v in names + others], "value string")
    rows = {r.value: r.surrogate for r in surrogates.draw_surrogates(values, "key").collect()}
    assert len(rows) == len(set(rows.values())) == 108 and not set(rows) & set(rows.values())
    assert all(re.fullmatch("Mr [A-Z][a-z]{2,}", rows[n]) for n in names)
    assert re.fullmatch("Mr [Α-ΡΣ-ΩΆ-Ώ][ά-ώ]{5,}", rows["Mr Παππάς"]) and re.fullmatch("Г-н [А-ЯЁ][а-яё]{3,}", rows["Г-н Юрий"])


def test_long_runs_take_linear_time(docs):
    texts = ["x" * 2_000_000, "a@b" + ".c" * 200_000]
    rows = surrogates.replace_personal_data(docs(texts), "key").orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[1].n_replaced == 1 and len(rows[1].text) == len(texts[1])


def test_names_keep_their_references(docs):
    texts = ["Mr John Smith met Mr. Smith. Later John Smith and Smith's son left Berlin.", "Mrs Jane Smith wrote.", "Smith is no name here.",
             "Dr Jane Doe and Prof. Max Roe know Mr Smith and Mr Jack McDonald", "Mr Paul Brown saw Mr Paul"]
    got = [r.text for r in surrogates.replace_personal_data(docs(texts), "key").orderBy("doc_id").collect()]
    name = "([A-Z][a-z]+)"
    first = re.fullmatch(rf"Mr {name} {name} met Mr\. {name}\. Later {name} {name} and {name}'s son left Berlin\.", got[0])
    john, smith = first[1], first[2]
    assert first.groups() == (john, smith, smith, john, smith, smith) and not {"John", "Smith"} & {john, smith}
    second = re.fullmatch(rf"Mrs {name} {smith} wrote\.", got[1])
    assert second[1] in surrogates.GIVEN["latin", True] and john in surrogates.GIVEN["latin", False]
    assert got[2] == texts[2]
    third = re.fullmatch(rf"Dr {second[1]} {name} and Prof\. {name} {name} know Mr {smith} and Mr {name} ([A-Za-z]+)", got[3])
    assert third and not {"Doe", "Max", "Roe", "Jack", "McDonald"} & set(third.groups())
    assert re.fullmatch(rf"Mr {name} {name} saw Mr \1", got[4]) and "Paul" not in got[4]
