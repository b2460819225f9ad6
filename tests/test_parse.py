from tidemark.operators.parse import parse_login, parse_person_csv, parse_shares, parse_students


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_login_lines(spark):
    # made-up log lines, some deliberately malformed, for the test
    lines = ["u1,192.0.2.1,fail,2024-03-01 00:08:53", "u1,192.0.2.1,FAIL,2024-03-01 00:08:54",
             "u1,192.0.2.1,fail,2024-03-01 25:08:53", "u1,192.0.2.1,fail,2024-03-01T00:08:53",
             "u1,fail,2024-03-01 00:08:53", "u1,192.0.2.1,fail,2024-03-01 00:08:53,x", "",
             "u1,192.0.2.1,fail,2024-03-01 00:08:53,"]
    got = [(r.valid, r.type) for r in parse_login(_lines(spark, lines)).orderBy("line_no").collect()]
    assert [v for v, _ in got] == [True, True, False, False, False, False, False, False]
    assert got[1][1] == "FAIL"


def test_share_lines(spark):
    # made-up share records, some deliberately malformed, for the test
    lines = ["shr1 10 1.50", "shr1  10 1.50", "shr1 10 1.50 ", "shr1 10", "shr1 12x 1.0", "shr1 -3 2"]
    got = [r.valid for r in parse_shares(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [True, False, True, False, False, True]


def test_student_lines(spark):
    # made-up student records, some deliberately malformed, for the test
    lines = ["Ann_Lee F 17 c01 90 80", "Ann_Lee F 17 c01 90", "Ann_Lee F 17 c01 ab 80",
             "Ann_Lee F 17 c01 90 80 ", ""]
    out = parse_students(_lines(spark, lines)).orderBy("line_no").collect()
    assert [r.valid for r in out] == [True, False, False, True, False]
    assert out[0].class_and_score.scores.score2 == 80


def test_person_csv(spark):
    # made-up person records, some deliberately malformed, for the test
    lines = ["id,name,age,score,cls", "p1,Ann Lee,41,8,c01", "p2,Bo Li, 41 ,8,c01", "p3,Bo Li,n/a,8,c01",
             "p4,Bo Li,41,,c01", "p5,Bo Li,41,8"]
    out = parse_person_csv(_lines(spark, lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.valid) for r in out] == [(1, True), (2, False), (3, False), (4, False), (5, False)]
