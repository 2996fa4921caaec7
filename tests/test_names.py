from tessitura.plans import text


def test_stop_words_are_no_key_names(spark):
    albums = spark.createDataFrame([(1, "The record by Ana Lima was made in Porto. The end")], "album_id long, album_information string")
    found = text.album_keywords(albums).first()
    assert found.album_keynames == ["Ana Lima", "Porto"]
    assert "record" in found.album_keynouns
