"""Texts and insults here are made up for the tests."""
import random

from groundwork.llm import toxicity as T


def _rows():
    rng = random.Random(2)
    parts = ["the", "ing", "tion", "er", "an", "ou", "re", "st", "ha", "es"]
    rows, labels = [], []
    for i in range(1000):
        words = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(60)]
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["blorkface", "Zquib", "vrumple"])
        rows.append((i, " ".join(words), None))
        labels.append((i, None, toxic))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = _rows()
    df = spark.createDataFrame([*rows, (5000, None, 1.0), (5001, "", 1.0), (5001, "", 1.0)],
                               "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = T.train(df, known)
    found = {r.doc_id: r for r in T.toxicity_scores(df, model).collect()}
    hidden = [i for i in range(1000) if found[i].held_out]
    assert 150 < len(hidden) < 250
    assert sum(found[i].predicted == labels[i][2] for i in hidden) >= 0.97 * len(hidden)
    assert found[5000].predicted == found[5001].predicted == 0
    assert T.toxicity_scores(df, model).count() == 1003
    kept = T.without_toxic(df, known)
    assert kept.columns == df.columns and 700 < kept.count() < 800


def test_toxic_words_that_begin_like_ordinary_ones():
    rng = random.Random(5)
    parts = ["la", "mi", "to", "ne", "ru", "sa", "po", "ki", "ver", "ung", "ost"]
    words = [b + x + y for b in ("grund", "stell", "verwo") for x in parts for y in parts]
    rng.shuffle(words)
    toxic, plain = words[:9], words[9:]
    ordinary = [" ".join(rng.choices(plain, k=40)) for _ in range(400)]
    insults = [" ".join(rng.choices(plain, k=36) + rng.sample(toxic, 4)) for _ in range(200)]
    model = T.train_dictionaries(insults[:100], ordinary[:300])
    known = T.Distances(model)
    assert sum(known.features(t, model.threshold)[1] > 0 for t in insults[100:]) >= 95
    assert sum(known.features(t, model.threshold)[1] > 0 for t in ordinary[300:]) <= 5


def test_scores_fit_the_share_of_toxic_rows_when_few_are_read(spark):
    rng = random.Random(3)
    parts = ["the", "ing", "tion", "er", "an", "ou", "re", "st"]
    rows = []
    for i in range(3000):
        words = ["".join(rng.choices(parts, k=2)) for _ in range(20)]
        if i % 20 == 0:  # half of the toxic texts show no toxic word
            words[5] = "blorkface"
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = T.toxicity_scores(df, T.train(df, df, texts=200))
    assert 0.05 < scores.agg({"score": "avg"}).first()[0] < 0.15


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    known = spark.createDataFrame([], "doc_id long, toxic int")
    assert T.toxicity_scores(df, T.train(df, known)).count() == 0
