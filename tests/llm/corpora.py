"""Small made-up corpora for the tests."""

import random


def documents(spark, rows=300, seed=5):
    """Random words with exact copies, copies that differ in white space or
    in one word, and passages that several documents share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts, passages = [], [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    for i in range(rows):
        kind = rng.random()
        if texts and kind < 0.2:
            text = rng.choice(texts)
        elif texts and kind < 0.3:
            text = rng.choice(texts).replace(" ", "\n", 3)
        elif texts and kind < 0.4:
            text = rng.choice(texts) + " " + rng.choice(words)
        else:
            text = " ".join(rng.choices(words, k=rng.randint(0, 200)))
            if kind < 0.6:
                text += " " + rng.choice(passages) + " " + rng.choice(words)
        texts.append(text)
    return spark.createDataFrame(
        [(i, t, rng.choice("abbbb"), "en") for i, t in enumerate(texts)],
        "doc_id bigint, text string, source string, lang string",
    ).repartition(4)
