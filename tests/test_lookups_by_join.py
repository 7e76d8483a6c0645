from lurescope.operators.routing import extract_fields
from lurescope.operators.themes import category_similarity


def test_many_cities(spark):
    """The longest name wins, whole words only, with more cities than could stand in an expression."""
    cities = [(f"town{i}", "UK", 1) for i in range(20_000)] + [("york", "UK", 1), ("new york", "US", 2), ("st. gallen", "Europe", 3)]
    zones = spark.createDataFrame(cities, "city string, zone string, zone_code int")
    texts = ["clicks in New  York?", "yorkshire", "from town19999 to york", "St. Gallen and york", None, "", "york, town7"]
    questions = spark.createDataFrame(list(enumerate(texts)), "question_id long, text string")
    found = dict(extract_fields(questions, zones).select("question_id", "city").collect())
    assert found == {0: "new york", 1: None, 2: "town19999", 3: "st. gallen", 4: None, 5: None, 6: "town7"}


def test_rewritten_categories_are_read_again(spark, tmp_path):
    path, texts = str(tmp_path / "categories"), spark.createDataFrame([("invoice due",)], "text string")
    scores = []
    for description in ("invoice due", "holiday photos"):
        row = [("money", "email_theme", 0, description)]
        spark.createDataFrame(row, "category string, category_set string, position int, description string").write.mode("overwrite").parquet(path)
        scores.append(category_similarity(texts, spark.read.parquet(path)).first().similarity)
    assert scores[0] > 0.99 and scores[1] == 0
