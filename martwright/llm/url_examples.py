"""A small table of labelled URLs from which the URL model learns.

The host names are made up. Each stands under every ending and with every path, so that only
names decide: what a site calls itself, not where it is registered or which language it offers.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

# Names of sites that a text corpus leaves out: betting, adult and dating sites, pills, loans, piracy, fraud, link farms.
BLOCKED = """casino-royal online-casino casinos-best lucky-slots slot-machines free-slots poker-room video-poker sports-betting bet-now
bets-today live-bets jackpot-win win-money roulette-wheel gambling-tips adult-videos xxx-tube porn-clips hot-sex sex-chat nude-cams
escort-girls singles-dating cheap-pills viagra-shop cialis-online pharmacy-discount weight-loss-pills payday-loans quick-loan
free-credit cracked-software warez-download torrent-movies keygen-free serial-keys free-followers buy-followers crypto-doubler
verify-account login-secure-update prize-winner claim-reward seo-links backlinks-cheap replica-watches fake-diplomas ad-server ads-network
click-tracker pixel-tracking link-farm spam-mailer"""

# Names of sites that it keeps.
ALLOWED = """city-library town-council history-museum garden-notes cooking-school daily-news weather-report science-journal physics-lectures
open-source-docs python-manual travel-diary mountain-hiking bird-watching football-club chess-lessons math-exercises
family-doctor health-ministry law-review tax-guide bank-of-town insurance-facts car-repair bicycle-shop furniture-store book-club
poetry-archive music-school film-critics photo-album art-gallery university-press student-union research-institute
climate-data energy-agency railway-times airport-info hotel-review restaurant-guide farmers-market flower-shop kids-games
board-games video-lessons free-courses online-encyclopedia word-dictionary"""

PREFIXES = ("", "www.", "blog.", "m.")
ENDINGS = ("com", "net", "org", "info")
PATHS = ("/", "/en/1024", "/de/88.html", "/fr/", "/es/archive")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, verdict`` of every name, each under every ending."""
    rows = []
    for verdict, names in (("block", BLOCKED), ("allow", ALLOWED)):
        for k, (name, ending) in enumerate(product(names.split(), ENDINGS)):
            # Prefixes and paths take turns, so that all appear with both verdicts alike.
            rows.append((f"https://{PREFIXES[k % 5 % 4]}{name}.{ending}{PATHS[k % len(PATHS)]}", verdict))
    return spark.createDataFrame(rows, "url string, verdict string")
