"""Leaks as written, re-parameterised and inconsistent ones. All questions are made up for the tests."""

from tifo.llm.decontamination import find_leaks

ITEMS = [
    (1, "If Clara buys 12 apples for 3 dollars each and then Clara sells 12 pears, how much money does she have left at the end?"),
    (2, "Name the longest river there."),
    (3, "the"),
    (4, None),
    (None, "no item has this text but the table does have the row"),
]
PLAIN = "There is nothing to see in this text of ordinary length about apples, pears and rivers. " * 3


def leaks(spark, documents, items=ITEMS, **options):
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted((r.doc_id, r.item_id, r.same_values) for r in found.collect())


def test_leaks(spark):
    question = ITEMS[0][1]
    other = question.replace("Clara", "Boris").replace("12", "7").replace("dollars", "euros")
    mixed = other.replace("Boris sells 7", "Dora sells 9")
    documents = [(1, PLAIN + question + PLAIN), (2, PLAIN + other), (3, PLAIN + mixed), (4, PLAIN), (5, question.upper() + "!!"), (6, "So: name the longest river there. " + PLAIN)]
    documents += [(7, None), (8, ""), (9, "the the"), (None, question), (1, question), (10, question * 3000)]
    assert leaks(spark, documents) == [(1, 1, True), (2, 1, False), (5, 1, True), (6, 2, True), (10, 1, True)]


def test_items_of_little_but_values_are_found_as_written(spark):
    items = [(1, "What is 12 + 7 * 3 - 45 / 9?"), (2, "Add 3 4 5 6 7 8 9 10 11 12 13 now.")]
    documents = [(1, PLAIN + items[0][1] + " " + PLAIN), (2, PLAIN + items[0][1].replace("12", "13")), (3, PLAIN + items[1][1]), (4, PLAIN)]
    assert leaks(spark, documents, items) == [(1, 1, True), (3, 2, True)]


def test_values_of_another_number_of_words(spark):
    question = ITEMS[0][1]
    changed = [question.replace("12", "1,200"), question.replace("Clara", "Mary Ann"), question.replace("12", "3.5").replace("Clara", "Mary-Ann")]
    documents = [(k, PLAIN + text + " " + PLAIN) for k, text in enumerate(changed)] + [(3, PLAIN + changed[1].lower()), (4, PLAIN + question.lower())]
    reverse = [(1, changed[0]), (2, changed[1])]
    assert leaks(spark, documents) == [(0, 1, False), (1, 1, False), (2, 1, False), (4, 1, True)]
    assert leaks(spark, [(1, question)], reverse) == [(1, 1, False), (1, 2, False)]


def test_short_items_on_request(spark):
    assert leaks(spark, [(1, "so the end"), (2, "no end")], [(1, "the"), (2, "The end!")], least_words=1) == [(1, 1, True), (1, 2, True)]


def test_empty_tables(spark):
    assert leaks(spark, [(1, PLAIN)], []) == []
    assert leaks(spark, []) == []
