from premia.llm import decontamination as dc

from .conftest import ODD_TEXTS


def test_copies_and_reparameterised_questions_are_found(spark, docs, prose):
    question = "A train leaves Boston at 9 and travels 120 miles to Denver, then back to Boston again in the same 9 hours."
    other = question.replace("Boston", "Leeds").replace("Denver", "York").replace("120", "340").replace("9", "7")
    mixed = other.replace("back to Leeds", "back to Paris")          # one name stands for two
    short = "Why do small red birds sing at dawn?"
    items = [(1, question), (2, short), (3, None), (4, ""), (5, prose(40, 1)), (None, prose(40, 2)), (5, prose(40, 1))]
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    texts = [prose(30, 3) + "\n" + question + " " + prose(30, 4), prose(30, 5) + " " + other, mixed[60:],
             "So: Why do small, red birds sing at dawn? " + prose(9, 6), prose(300, 7), prose(20, 1), "Boston Boston " * 40]
    table = docs(texts + ODD_TEXTS)
    rows = {r.doc_id: r for r in dc.contaminated_documents(table, benchmark).collect()}
    assert {d: r.item_ids for d, r in rows.items()} == {0: [1], 1: [1], 3: [2], 5: [5]}
    assert rows[0].exact and not rows[1].exact
    left = dc.decontaminate(table, benchmark)
    assert left.columns == table.columns and left.count() == len(texts) + len(ODD_TEXTS) - 4
    assert dc.decontaminate(docs([]), benchmark).count() == 0
    assert dc.decontaminate(table, benchmark.limit(0)).count() == table.count()


def test_copies_in_other_case_and_values_of_several_words_are_found(spark, docs, prose):
    question = "How many of the 1,250 people who live near New York would take the early train to work each day?"
    names = "Anna Berg met Carl Dahl and Emil Falk near Graz before Hugo Iven left Jena for Kiel"
    accents = "über den Wolken muss die Freiheit wohl grenzenlos sein sagte Änne Öhm aus Überlingen gestern"
    benchmark = spark.createDataFrame([(1, question), (2, names), (3, accents)], "item_id long, text string")
    texts = [question.upper(), names.lower(), accents.upper(), prose(20, 1) + " " + names + " " + prose(20, 2),
             question.replace("1,250", "340").replace("New York", "Paris"),
             question.replace("1,250", "12,000,000").replace("New York", "St. Louis"), prose(300, 3)]
    rows = {r.doc_id: r for r in dc.contaminated_documents(docs(texts), benchmark).collect()}
    assert {d: r.item_ids for d, r in rows.items()} == {0: [1], 1: [2], 2: [3], 3: [2], 4: [1], 5: [1]}
