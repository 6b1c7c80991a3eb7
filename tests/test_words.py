from rivulet.operators import words


def test_word_count_of_uneven_lines(spark):
    df = spark.createDataFrame([("oak elm oak",), ("elm",), ("Oak  ",), ("ash oak",)], "value string")
    out = {r.word: r.n for r in words.word_count(df).collect()}
    assert out == {"oak": 3, "elm": 2, "Oak": 1, "ash": 1}


def test_running_count_without_empty_words(spark):
    df = spark.createDataFrame([(3, "tea  milk"), (5, " tea tea"), (90, "milk ")], "line_id long, value string")
    out = words.running_word_count(df, drop_empty=True, rows_per_range=1).orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.pos, r.word, r.n) for r in out] == [
        (3, 0, "tea", 1), (3, 2, "milk", 1), (5, 1, "tea", 2), (5, 2, "tea", 3), (90, 0, "milk", 2)]


def test_running_count_keeps_empty_words_and_copies(spark):
    # Line 2 is a re-delivered copy of line 1.
    rows = [(1, "a  b"), (2, "a"), (2, "a"), (3, "")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    out = sorted((r.line_id, r.pos, r.word, r.n) for r in words.running_word_count(df, rows_per_range=1).collect())
    assert out == [(1, 0, "a", 1), (1, 1, "", 1), (1, 2, "b", 1), (2, 0, "a", 2), (2, 0, "a", 3), (3, 0, "", 2)]


def test_nonempty_keeps_original_positions(spark):
    df = spark.createDataFrame([(1, "p  q  "), (2, " p"), (3, ""), (4, "  ")], "line_id long, value string")
    out = sorted((r.line_id, r.pos, r.token) for r in words.nonempty(words.tokenize(df)).collect())
    assert out == [(1, 0, "p"), (1, 2, "q"), (2, 1, "p")]


def test_tuple_text(spark):
    df = spark.createDataFrame([("music12", 40), (None, 7), ("", None)], "name string, score int")
    assert [r[0] for r in df.select(words.tuple_text("name", "score")).collect()] == [
        "(music12,40)", "(null,7)", "(,null)"]
