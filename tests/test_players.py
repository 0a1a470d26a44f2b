from huddle.operators.players import TOTALS, player_box_score


def test_each_form_of_a_description(spark):
    """Descriptions made up for this test."""
    texts = [
        "(5:59) (Shotgun) A.Ace pass short left to B.Bee for 12 yards, TOUCHDOWN",
        "A.Ace pass left end to B.Bee for -3 yards",
        "A.Ace pass incomplete deep right to B.Bee",
        "(0:10) A.Ace pass INTERCEPTED by C.Cee",
        "B.Bee left tackle for 4 yards",
        "B.Bee middle for 1 yard, TOUCHDOWN",
        "Bo left right guard for 2 yards",
        "B.Bee up the middle", "a.ace PASS incomplete", "Timeout", "", None,
    ]
    rows = [("g", str(i), "7", text) for i, text in enumerate(texts)] + [("g", None, "7", texts[0]), (None, "1", "7", texts[0]), ("g", "x", None, texts[0])]
    plays = spark.createDataFrame(rows, "game_id string, play_id string, possession_team_id string, play_text string")
    got = {r.player: tuple(r[c] for c in TOTALS) for r in player_box_score(plays).collect()}
    assert got == {
        "A.Ace": (4, 2, 9, 0, 0, 0, 0, 0),
        "B.Bee": (0, 0, 0, 2, 5, 2, 9, 2),
        "Bo left": (0, 0, 0, 1, 2, 0, 0, 0),
    }
