import random

from adpulse.llm.decontaminate import find_copies


def test_whole_and_edited_copies_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(2)
    words = [f"term{k}" for k in range(2000)]
    items = [draw.choices(words, k=30) for _ in range(20)]
    around = lambda: draw.choices(words, k=100)
    edited = [w if k % 7 else "changed" for k, w in enumerate(items[1])]
    shorter = items[2][:10] + items[2][13:]
    docs = [around() + items[0] + around(), around() + edited, shorter + around(), around(), around() + items[3][:8] + around(), items[4] + around() + items[5]]
    rows = [(k, " ".join(d)) for k, d in enumerate(docs)] + [(10, None), (11, ""), (0, " ".join(docs[0])), (12, " ".join(items[0]).upper().replace(" ", ", "))]
    known = [(k, " ".join(i)) for k, i in enumerate(items)] + [(90, None), (91, ""), (92, "two words")]
    table = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(known, "item_id long, text string")
    found = find_copies(*table)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (5, 4), (5, 5), (12, 0)]
    assert find_copies(table[0].limit(0), table[1]).count() == 0
    assert find_copies(table[0], table[1].limit(0)).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark):
    draw = random.Random(3)
    items = [draw.choices([f"term{k}" for k in range(2000)], k=30) for _ in range(10)]
    edited = [[w if k % 7 else "changed" for k, w in enumerate(i)] for i in items]
    docs = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(items + edited)], "doc_id long, text string")
    found = find_copies(docs, spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k % 10) for k in range(20)]


def test_a_passage_of_a_long_item_is_found(spark):
    draw = random.Random(4)
    words = [f"term{k}" for k in range(2000)]
    item, around = draw.choices(words, k=250), draw.choices(words, k=100)
    docs = [around + item[70:170] + around, around + item[70:85] + around]
    found = find_copies(
        spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"),
    ).collect()
    assert [r.doc_id for r in found] == [0] and 0.39 < found[0].score < 0.42


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "Quadratic reciprocity"), (2, "水在标准大气压下的沸点是多少度"), (3, "น้ำเดือดที่อุณหภูมิเท่าไร"), (4, "沸点")]
    docs = [(1, "a law of quadratic reciprocity."), (2, f"问题：{items[1][1]}？答案"), (3, f"ถาม {items[2][1]} ตอบ"), (4, "quadratic forms, reciprocity"), (5, "今天天气很好")]
    found = find_copies(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (2, 4), (3, 3)]
