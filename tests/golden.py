"""A six-record product dump with hand-worked results (all values made up for the tests).

P0 is a discontinued product; P1 has two category paths sharing Books[1] and a
repeated (customer, day) review; P2 declares one similar id but lists two; P3
uses the "customer:" spelling and a negative rank; P4 appears twice.
"""

from shelfscope.schemas import DUMP_LINES

GOLDEN = """# catalog fixture
Total items: 6

Id:   0
ASIN: P000000000
  discontinued product

Id:   1
ASIN: P000000001
  title: River Maps
  group: Book
  salesrank: 500
  similar: 5  P000000002  P000000003  P000000004  P000000000  X999999999
  categories: 2
   |Books[1]|Travel[2]|General[3]
   |Books[1]|History[4]|General[5]
  reviews: total: 7
    2003-7-4  cutomer: CA  rating: 5  votes:  10  helpful:   9
    2003-7-4  cutomer: CB  rating: 4  votes:   0  helpful:   0
    2003-7-4  cutomer: CC  rating: 4  votes:   4  helpful:   1
    2003-7-4  cutomer: CA  rating: 1  votes:   2  helpful:   2
    2004-1-15  cutomer: CA  rating: 1  votes:   8  helpful:   6
    2004-1-15  cutomer: CD  rating: 2  votes:   2  helpful:   1
    2004-11-2  cutomer: CE  rating: 5  votes:   5  helpful:   3

Id:   2
ASIN: P000000002
  title: Harbour Walks
  group: Book
  salesrank: 100
  similar: 1  P000000001  P000000003
  categories: 1
   |Books[1]|Travel[2]
  reviews: total: 2
    2005-3-1  cutomer: CA  rating: 3  votes:   4  helpful:   1
    2005-3-2  cutomer: CB  rating: 5  votes:   0  helpful:   0

Id:   3
ASIN: P000000003
  title: Kite Racer
  group: Video Games
  salesrank: -1
  similar: 0
  categories: 1
   |Games[6]|Misc
  reviews: total: 1
    2005-6-9  customer: CF  rating: 4  votes:   3  helpful:   3

Id:   4
ASIN: P000000004
  title: Quiet Hours
  group: Music
  salesrank: 900
  similar: 0
  categories: 0
  reviews: total: 0

Id:   5
ASIN: P000000004
  title: Quiet Hours (reissue)
  group: DVD
  salesrank: 7
  similar: 1  P000000004

"""


def p(n: int) -> str:
    return f"P{n:09d}"


def lines_df(spark, text: str, file_name: str = "dump.txt"):
    """A dump line table from literal text; a trailing newline ends the last line."""
    body = text[:-1] if text.endswith("\n") else text
    rows = [(file_name, i + 1, line) for i, line in enumerate(body.split("\n"))]
    return spark.createDataFrame(rows, DUMP_LINES)
