from tessitura.operators.substring import substring_join


def test_texts_are_not_broadcast(spark):
    terms = spark.createDataFrame([("blue",), ("a%",), ("none",)], "term string")
    texts = spark.createDataFrame([(1, "Deep Blue"), (2, "a% of it"), (3, None), (4, "blu e")], "id long, name string")
    # Shuffled before the joins, so that their true sizes are known.
    found = substring_join(terms.repartition(4, "term"), texts.repartition(4, "id"), "name", literal=True)
    assert sorted((r.term, r.id) for r in found.collect()) == [("a%", 2), ("blue", 1)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
