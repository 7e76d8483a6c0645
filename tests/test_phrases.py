"""Finding the first of many phrases, against a plain loop."""

import random

from pyspark.sql import functions as F

from lurescope.functions.phrases import first_phrase
from lurescope.operators.routing import tag_by_rules


def plain(text, phrases):
    found = [(position, label) for position, label, phrase in phrases if phrase is not None and text is not None and phrase in text]
    return min(found)[::-1] if found else (None, None)


def found(df, phrases, **options):
    rows = df.select("text", first_phrase(F.col("text"), phrases, **options).alias("hit")).collect()
    return [(r.text, (r.hit.label, r.hit.position)) for r in rows]


def test_conditions_and_automaton_agree_with_a_loop(spark):
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choices("ab é🙂", k=n))

    phrases = [(rng.randrange(40), "label%d" % rng.randrange(9), text(rng.randint(2, 5))) for _ in range(60)] + [(0, "none", None)]
    texts = [None, "", *(text(rng.randint(1, 12)) for _ in range(300)), text(100_000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for chosen in (phrases, [*phrases, (20, "any", "")], []):
        expected = [(t, plain(t, chosen)) for t in texts]
        assert found(df, chosen) == expected
        assert found(df, chosen, inlined=0) == expected


def test_twenty_thousand_rules(spark):
    rules = spark.createDataFrame([(n, f"label{n % 7}", f"phrase {n}.") for n in range(20_000)], "priority int, label string, phrase string")
    questions = spark.createDataFrame([(1, "Is it PHRASE  19999. or phrase 712.?"), (2, "phrase 20000."), (3, None), (4, " ")], "question_id long, text string")
    got = {r.question_id: (r.rule_label, r.rule_priority, r.rule_score) for r in tag_by_rules(questions, rules).collect()}
    assert got == {1: ("label5", 712, 1.0), 2: (None, None, None), 3: (None, None, None), 4: (None, None, None)}
