"""Tests for festival scraping, embedding and search. The pages and chat turns are synthetic."""

import re
from html.parser import HTMLParser
from itertools import takewhile
from xml.etree.ElementTree import TreeBuilder

import numpy as np
import pytest

from playmill.jobs import festivals as jobs
from playmill.operators.text_embedding import with_embedding
from playmill.plans import chat, festivals
from playmill.queries import festivals as queries
from tests.builders import LISTENS_SCHEMA
from tests.comparison import assert_rows_equal, run_sql

PAGE = """
<script>var ad = "<h3>Pub : ici</h3>";</script><!-- <h3>Ancien : 2020</h3> --><![unknown]>
<article>
  <H3> <b>L&#x27;Été</b> Fest&nbsp;: 5 : 6 août </H3>
  loose text <a href="/artiste/0">Not nested</a>
  <p>Du 5 à Nulle-Part</p>
  <p>Le 5 août &agrave;&nbsp;Ville Haute<br><a href='https://a.example/?x=1&amp;y=2'>La billetterie</a></p>
  <p>Le reste suit.</p>
  <ul><li><a href="/artiste/1"> Bo &amp; Cy </a></li><li><a href="/artiste/2"><img src="x"></a></li>
      <li><A HREF="/artiste/3">An<!-- x --> a</A></li><li><a href="/artiste/1">Bo &amp; Cy</a><a>No link</a></li></ul>
  <div><h3>Inner : 7 août</h3><p><a href="/artiste/4">Dee</a></p></div></span>
  <h3>Sans dates</h3><p><a href="/artiste/5">Lost</a></p>
  <h3>Relatif : 8 août</h3><p><a href="https://passfetzo.example">Ici</a><a href="/local">BILLETTERIE</a></p>
  <h2>Ailleurs</h2><p><a href="/artiste/6">Elsewhere</a></p>
  <h3>Dernier : 9 août</h3><p><a href="http://guichetzo.example/9">Réserver</a></p>
</article><footer><a href="/artiste/">Tous</a></footer>
"""
PAGES_SCHEMA = "page_id bigint, html string"


@pytest.fixture(scope="module")
def pages(spark):
    unclosed_html = (
        "<div>" * 5000 + '<h3>Profond : 1 mai</h3><p><a href="/artiste/7">Eve'
    )
    return spark.createDataFrame(
        [(1, PAGE), (2, None), (3, ""), (4, unclosed_html)], PAGES_SCHEMA
    )


def test_parse_festivals_follows_html_structure(pages):
    expected = [
        (
            1,
            0,
            "L'ÉtéFest",
            "5 : 6 août",
            "Ville Haute",
            "https://a.example/?x=1&y=2",
            ["Bo & Cy", "Ana", "Dee"],
        ),
        (1, 1, "Inner", "7 août", "", None, ["Dee"]),
        (1, 2, "Relatif", "8 août", "", None, []),
        (1, 3, "Dernier", "9 août", "", "http://guichetzo.example/9", []),
        (4, 0, "Profond", "1 mai", "", None, ["Eve"]),
    ]
    assert_rows_equal(festivals.parse_festivals(pages), expected)


class ReferencePageParser(HTMLParser):
    """Independent reference scraper built on ElementTree. Requires balanced HTML tags."""

    def __init__(self, html):
        super().__init__()
        self.tree = TreeBuilder()
        self.feed(re.sub("(?s)<script>.*?</script>", "", f"<page>{html}</page>"))

    def handle_starttag(self, tag, attrs):
        self.tree.start(tag, dict(attrs))
        if tag in ("br", "img", "meta"):
            self.tree.end(tag)

    def handle_endtag(self, tag):
        self.tree.end(tag)

    def handle_data(self, data):
        self.tree.data(data)

    def festivals(self):
        def get_text(element):
            return "".join(fragment.strip() for fragment in element.itertext())

        root = self.tree.close()
        next_siblings = {
            child: parent[index + 1 :]
            for parent in root.iter()
            for index, child in enumerate(parent)
        }
        for heading in root.iter("h3"):
            if heading_match := re.match(festivals.HEADING_PATTERN, get_text(heading)):
                blocks = list(
                    takewhile(
                        lambda block: block.tag not in ("h2", "h3"),
                        next_siblings[heading],
                    )
                )
                links = [
                    (link.get("href"), get_text(link))
                    for block in blocks
                    for link in block.findall(".//a[@href]")
                ]
                sentences = [
                    get_text(block)
                    for block in blocks
                    if get_text(block)[:3] in ("Du ", "Le ")
                ]
                locations = [
                    "",
                    *(
                        location
                        for sentence in sentences
                        for location in re.findall(festivals.PLACE_PATTERN, sentence)[
                            :1
                        ]
                    ),
                ]
                ticket_site_pattern = "|".join(festivals.TICKET_SITES)
                ticket_urls = [
                    "",
                    *(
                        url
                        for url, label in links
                        if "billetterie" in label.lower()
                        or re.search(ticket_site_pattern, url)
                    ),
                ]
                lineup = dict.fromkeys(
                    label for url, label in links if label and "/artiste/" in url
                )
                yield *heading_match.groups(), locations[-1].strip(), (
                    ticket_urls[-1] if ticket_urls[-1][:4] == "http" else None
                ), list(lineup)


def test_scrape_festivals_matches_reference_parser(spark, medium_tables):
    _, fetched_pages = run_sql(
        medium_tables, "SELECT page_id, html FROM festival_pages WHERE html IS NOT NULL"
    )
    expected = [
        (page_id, festival_no, *festival)
        for page_id, html in fetched_pages
        for festival_no, festival in enumerate(ReferencePageParser(html).festivals())
    ]
    assert_rows_equal(queries.scrape_festivals(spark, medium_tables), expected)


def test_index_skips_empty_lineups_without_renumbering_ids(pages):
    documents = festivals.build_index_documents(
        festivals.parse_festivals(pages)
    ).select("vector_id", "lineup_text", "billetterie")
    first_document = ("festival_0", "Bo & Cy, Ana, Dee", "https://a.example/?x=1&y=2")
    assert_rows_equal(
        documents,
        [first_document, ("festival_1", "Dee", ""), ("festival_4", "Eve", "")],
    )


def test_headliners_are_ranked_by_listener_count_then_lineup_order(spark, pages):
    plays = [
        ("u", "DEE", "t"),
        ("u", "dee", "t"),
        ("v", "Dée", "t"),
        (None, "Ana", "t"),
        ("v", "Ana", None),
    ]
    listens = spark.createDataFrame(
        [(user, None, artist, track) for user, artist, track in plays], LISTENS_SCHEMA
    )
    headliners = festivals.get_headliners(
        festivals.parse_festivals(pages), listens, n=2
    ).filter("page_id = 1 AND festival_no = 0")
    assert_rows_equal(
        headliners.select("rank", "artist", "n_listeners", "n_plays"),
        [(1, "Dee", 1, 2), (2, "Bo & Cy", 0, 0)],
    )


def test_embeddings_ignore_case_and_accents_and_tolerate_typos(spark):
    texts = [
        "Marlène Dufresne",
        "DUFRESNE, marlene!",
        "Marlene Dufresnes",
        "Quiet Harbour",
        "?!",
        None,
    ]
    rows = with_embedding(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
        "text",
        512,
    ).collect()
    vectors = np.array([row.embedding for row in sorted(rows)])
    assert vectors.shape == (6, 512) and np.linalg.norm(
        vectors, axis=1
    ) == pytest.approx(1)
    _, variant_score, typo_score, *unrelated_scores = vectors @ vectors[0]
    assert (
        variant_score == pytest.approx(1)
        and typo_score > 0.6
        and np.abs(unrelated_scores).max() < 0.2
    )


def test_export_index_and_search_end_to_end(spark, pages, tmp_path):
    base_dir = str(tmp_path)
    pages.write.parquet(f"{base_dir}/pages")
    questions = [(1, "Où voir EVE ?"), (2, "Un festival avec Ana")]
    spark.createDataFrame(
        questions, "question_id bigint, question string"
    ).write.parquet(f"{base_dir}/questions")

    assert_rows_equal(
        jobs.export_festivals(spark, f"{base_dir}/pages", base_dir), [(5, 3)]
    )
    assert_rows_equal(
        jobs.read_festivals(spark, base_dir), festivals.parse_festivals(pages)
    )
    assert any(
        "L'Été" in part_file.read_text()
        for part_file in tmp_path.glob("festivals/*.json")
    )
    assert_rows_equal(
        jobs.index_festivals(spark, base_dir, f"{base_dir}/index"), [("accepted", 3)]
    )
    assert_rows_equal(
        jobs.index_festivals(spark, base_dir, f"{base_dir}/index"), [("accepted", 6)]
    )
    jobs.search_festivals(
        spark, f"{base_dir}/questions", f"{base_dir}/index", base_dir, k=1, embed=True
    )
    assert_rows_equal(
        spark.read.parquet(f"{base_dir}/answers").select("question_id", "nom"),
        [(1, "Profond"), (2, "L'ÉtéFest")],
    )


def test_top_search_result_includes_queried_artist(spark, small_tables):
    lineup_artists = {
        artist.lower()
        for row in queries.scrape_festivals(spark, small_tables).collect()
        for artist in row.artistes
    }
    artist_by_question = dict(
        run_sql(
            small_tables,
            "SELECT question_id, lower(artist_name) FROM festival_questions",
        )[1]
    )
    answers = (
        queries.search_scraped_festivals(spark, small_tables)
        .filter("rank = 1")
        .collect()
    )
    hits = [
        artist_by_question[row.question_id] in row.lineup_text.lower()
        for row in answers
        if artist_by_question[row.question_id] in lineup_artists
    ]
    assert len(hits) > 20 and np.mean(hits) > 0.9


def test_chat_histories_keep_duplicates_and_sort_nulls_first(spark):
    turns = [
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
        (1, None, "user", "a"),
        (1, 2, None, "c"),
    ]
    conversations = spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    )
    messages = [(None, "user", "a"), (2, None, "c"), (2, "user", "b"), (2, "user", "b")]
    assert_rows_equal(chat.build_session_histories(conversations), [(1, 4, messages)])
