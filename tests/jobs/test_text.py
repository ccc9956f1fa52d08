"""Test text ingestion, modeling and search jobs against dense matrix references."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from sylvamix.operators import joins
from sylvamix.plans.text import pages, topics, weights
from sylvamix.statements import equivalent_sql
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import make_export_xml, page
from tests.support.tables import (
    read_input,
    read_report,
    override_input_path,
    override_input_rows,
)


class DocumentTermMatrix:
    """Dense page-by-term weight matrix with L2-normalized rows."""

    def __init__(self, database):
        rows = database.rows("wiki", "FROM weights WHERE weight > 0")
        self.pages, page_indices = np.unique(
            [row["page_id"] for row in rows], return_inverse=True
        )
        self.terms, term_indices = np.unique(
            [row["term"] for row in rows], return_inverse=True
        )
        self.values = np.zeros((len(self.pages), len(self.terms)))
        self.values[page_indices, term_indices] = [row["weight"] for row in rows]
        self.values /= np.linalg.norm(self.values, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def matrix(database):
    return DocumentTermMatrix(database)


def test_term_counts_from_raw_files_need_no_dictionary(spark, tmp_path, out):
    export_xml = make_export_xml(
        page("The spark and the [[data|spark]]", "Fire"), page("", "Blank")
    )
    (tmp_path / "wiki.xml").write_text(
        export_xml.replace("</export>", "<page><title>Cut")
    )
    (tmp_path / "stop.txt").write_text("the\nand\n")
    inputs = {"wiki_pages": tmp_path / "wiki.xml", "stop_words": tmp_path / "stop.txt"}

    case_sensitive_df = weights.wiki_term_counts(spark, inputs, out).drop("page_id")
    case_insensitive_df = weights.wiki_term_counts(
        spark, inputs, ignore_stop_case=True
    ).drop("page_id")

    assert_same_rows(case_sensitive_df, [("the", "Fire", 1), ("spark", "Fire", 2)])
    assert_same_rows(case_insensitive_df, [("spark", "Fire", 2)])
    assert read_report(out, "page_counts") == {"ok": 1, "empty": 1, "broken": 1}


def test_complete_pages_are_recovered_from_truncated_exports(spark, tmp_path, out):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "whole.xml").write_text(
        make_export_xml(page("a &amp; b", "First"), page(None, "Second"))
    )
    (export_dir / "cut.xml").write_text(
        make_export_xml(page("abc", "Third"), page("lost", "Fourth"))[:-30]
    )

    result_df = pages.wiki_dump_pages(spark, {"wiki_dumps": export_dir}, out)

    expected = [(0, "First", 5), (1, "Second", 0), (0, "Third", 3)]
    assert_same_rows(result_df.select("page_no", "title", "text_chars"), expected)
    (broken_file,) = pq.read_table(f"{out}/broken_files")["file"].to_pylist()
    assert broken_file.endswith("cut.xml")


@pytest.mark.parametrize("job", [weights.wiki_tf_idf, weights.wiki_new_page_weights])
def test_weights_match_sql_without_broadcast_joins(
    spark, data, database, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 50)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 40)

    assert_same_rows(job(spark, data), database.table(equivalent_sql(job)))


def test_rendered_text_covers_every_readable_page(spark, data, database):
    rendered = pages.wiki_rendered_text(spark, data).collect()

    plain = database.table(equivalent_sql(pages.wiki_plain_text))
    assert sorted(row.page_id for row in rendered) == sorted(
        plain["page_id"].to_pylist()
    )
    for markup in ("'''", "<ref", "&nbsp;", "[http", "File:"):
        assert not any(markup in row.rendered_text for row in rendered)


def test_context_lemmas_recover_held_out_dictionary_forms(
    spark, data, database, tmp_path
):
    lemma_by_form = {
        row["form"]: row["lemma"] for row in read_input(data, "lemma_forms").to_pylist()
    }
    held_out = {form: lemma for form, lemma in lemma_by_form.items() if lemma < "t"}
    untagged_rows = [
        (form, None, lemma) for form, lemma in lemma_by_form.items() - held_out.items()
    ]
    inputs = override_input_rows(data, "tagged_forms", untagged_rows, tmp_path)

    tagged_df = pages.wiki_context_lemmas(
        spark, inputs | {"wiki_articles": inputs["wiki_pages"]}
    )

    columns = ["page_id", "pos", "token"]
    expected_tokens = database.table(equivalent_sql(pages.wiki_token_lemmas)).select(
        columns
    )
    assert_same_rows(tagged_df.select(columns), expected_tokens)
    is_correct = [
        row.lemma == held_out[row.token]
        for row in tagged_df.collect()
        if row.token in held_out
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) > 0.9


def expected_tags_and_lemmas(text, entries):
    """Yield ground-truth tags and lemmas from the synthetic grammar, which jobs must not hardcode."""
    sentences = (
        regex.findall(r"[\p{L}\p{N}]+", part) for part in re.split(r"[.!?] ", text)
    )
    for sentence_no, sentence in enumerate(filter(None, sentences)):
        tag = None
        for token in sentence:
            lemma_by_tag = entries.get(token) or entries.get(token.lower(), {})
            if len(lemma_by_tag) == 1:
                ((tag, lemma),) = lemma_by_tag.items()
            elif not lemma_by_tag and regex.fullmatch(r"[0-9]+|\p{Lu}.*y", token):
                tag = "NUM" if token.isdigit() else "NAME"
                lemma = token
            else:
                tag = "VERB" if tag in ("PRON", "AUX", "NOUN", "NAME") else "NOUN"
                lemma = lemma_by_tag.get(tag) or re.sub(
                    "(ek|ith|oan)$", "", token.lower()
                )
            yield sentence_no, token, lemma_by_tag, tag, lemma


@pytest.fixture(scope="module")
def articles(spark, training_data):
    entries = defaultdict(dict)
    for row in read_input(training_data, "tagged_forms").to_pylist():
        entries[row["form"]][row["tag"]] = row["lemma"]
    inputs = override_input_path(
        training_data, "wiki_pages", f"{training_data}/wiki_articles.parquet"
    )
    texts = pages.wiki_plain_text(spark, inputs).collect()
    return {
        row.page_id: list(expected_tags_and_lemmas(row.plain_text, entries))
        for row in texts
    }


def test_context_tags_and_lemmas_match_reference_grammar(
    spark, training_data, articles
):
    rows = pages.wiki_context_lemmas(spark, training_data).collect()

    assert (
        len({row[:2] for row in rows}) == len(rows) == sum(map(len, articles.values()))
    )
    matches_by_entry_count = defaultdict(list)
    for page_id, pos, *token_fields, tag, lemma in rows:
        sentence_no, token, lemma_by_tag, *expected = articles[page_id][pos]
        assert (
            token_fields == [sentence_no, token]
            and lemma
            and (not lemma_by_tag or lemma_by_tag[tag] == lemma)
        )
        matches_by_entry_count[min(len(lemma_by_tag), 2)].append(
            [tag, lemma] == expected
        )
    accuracy = [np.mean(matches_by_entry_count[n_entries]) for n_entries in range(3)]
    assert min(accuracy) >= 0.9, accuracy
    tags = read_input(training_data, "tagged_forms")["tag"].to_pylist()
    assert {"NOUN", "VERB"} <= {row.tag for row in rows} <= set(tags)


def test_context_tf_idf_matches_reference_grammar(spark, training_data, articles):
    stop_words = set(read_input(training_data, "stop_words")["word"].to_pylist())
    expected = Counter(
        (page_id, lemma.lower())
        for page_id, words in articles.items()
        for *_, lemma in words
        if len(lemma) >= 3 and lemma.isalpha() and lemma not in stop_words
    )

    rows = weights.wiki_context_tf_idf(spark, training_data).collect()

    actual = Counter({(row.page_id, row.term): row.n for row in rows})
    page_lengths = Counter()
    assert ((actual - expected) + (expected - actual)).total() < 0.02 * expected.total()
    doc_freq = Counter(row.term for row in rows)
    for row in rows:
        page_lengths[row.page_id] += row.n
    assert [row.weight for row in rows] == pytest.approx(
        [
            row.n
            / page_lengths[row.page_id]
            * np.log(len(articles) / doc_freq[row.term])
            for row in rows
        ]
    )


def test_related_pages_match_brute_force(spark, data, matrix):
    cosines = np.triu(matrix.values @ matrix.values.T, 1)
    pairs = np.argwhere(cosines >= 0.4)
    expected = [(matrix.pages[a], matrix.pages[b], cosines[a, b]) for a, b in pairs]

    assert_same_rows(topics.wiki_related_pages(spark, data), expected)


def test_latent_concepts_match_dense_svd(spark, data, matrix, out):
    rows = sorted(topics.wiki_latent_concepts(spark, data, out).collect())

    singular_values = [row.singular_value for row in rows]
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix.values, compute_uv=False)[:20], rel=0.01
    )
    vectors = np.array(
        pq.read_table(f"{out}/term_vectors").sort_by("term")["vector"].to_pylist()
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(20), abs=1e-9)
    coordinates = pq.read_table(f"{out}/page_coordinates").sort_by("page_id")[
        "coordinates"
    ]
    assert np.array(coordinates.to_pylist()) == pytest.approx(
        matrix.values @ vectors, abs=1e-9
    )
    assert np.linalg.norm(matrix.values @ vectors, axis=0) == pytest.approx(
        singular_values, rel=0.01
    )
    for row, vector in zip(rows, vectors.T):
        assert row.top_terms == list(
            matrix.terms[np.argsort(-abs(vector), kind="stable")[:10]]
        )


def test_related_terms_match_brute_force(spark, data, matrix, out):
    rows = topics.wiki_related_terms(spark, data, out, n_concepts=5, top=3).collect()

    _, singular_values, components = np.linalg.svd(matrix.values, full_matrices=False)
    embeddings = components[:5].T * singular_values[:5]
    norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
    normalized = embeddings / norms.clip(1e-9)
    cosines = normalized @ normalized.T - 9 * np.eye(len(normalized))
    top_cosines = -np.sort(-cosines)[:, :3]
    term_index = {term: i for i, term in enumerate(matrix.terms)}
    assert len(rows) == 3 * (
        len(term_index) - read_report(out, "term_counts")["omitted"]
    )
    assert len(rows) > 0.95 * top_cosines.size
    cosine_errors = [
        top_cosines[term_index[row.term], row.place - 1]
        - cosines[term_index[row.term], term_index[row.related_term]]
        for row in rows
    ]
    assert np.mean(np.array(cosine_errors) < 1e-6) > 0.95


def test_related_terms_are_exact_for_unclustered_embeddings(
    spark, data, out, monkeypatch
):
    embeddings = np.random.default_rng(0).normal(size=(2000, 20))
    term_rows = [(str(i), vector) for i, vector in enumerate(embeddings.tolist())]
    embeddings_df = spark.createDataFrame(
        term_rows, "term string, features array<double>"
    )
    monkeypatch.setattr(topics.Concepts, "term_positions", lambda self: embeddings_df)
    monkeypatch.setattr("sylvamix.operators.neighbors.ROWS_PER_CELL", 50)

    rows = topics.wiki_related_terms(spark, data, out).collect()

    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    expected = np.argsort(-normalized @ normalized.T)[:, 1:11]
    actual = np.full(expected.shape, -1)
    for row in rows:
        actual[int(row.term), row.place - 1] = int(row.related_term)
    assert len(rows) == expected.size and (actual == expected).all()


def test_related_terms_meet_min_recall(spark, data, out):
    exact_pairs = (
        topics.wiki_related_terms(spark, data).select("term", "related_term").collect()
    )

    approx_df = topics.wiki_related_terms(
        spark, data, out, min_recall=0.9, n_trials=500
    )

    approx_pairs = approx_df.select("term", "related_term").collect()
    recall = len({*approx_pairs} & {*exact_pairs}) / len(exact_pairs)
    assert 0.9 <= recall < 1 and read_report(out, "probing")["n_trials"] == 500
    assert read_report(out, "probing")["recall"] == pytest.approx(recall, abs=0.03)


def test_nearest_pages_match_brute_force(
    spark, data, matrix, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("sylvamix.operators.neighbors.ROWS_PER_CELL", 5)
    topics.wiki_latent_concepts(spark, data, str(tmp_path / "concepts"))
    coordinates_table = pq.read_table(
        tmp_path / "concepts" / "page_coordinates"
    ).sort_by("page_id")
    embeddings = np.array(coordinates_table["coordinates"].to_pylist())

    rows = topics.wiki_nearest_pages(spark, data, out).collect()

    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 9 * np.eye(len(normalized))
    query_idx, neighbor_idx = matrix.pages.searchsorted(
        [(row.page_id, row.nearby_page_id) for row in rows]
    ).T
    assert [row.cosine for row in rows] == pytest.approx(
        cosines[query_idx, neighbor_idx]
    )
    n_true_neighbors = np.sum(
        cosines[query_idx, neighbor_idx] > np.sort(cosines)[query_idx, -10] - 1e-9
    )
    assert (
        n_true_neighbors / (10 * len(normalized)) + 1e-9
        >= read_report(out, "probing")["recall"]
        >= 0.95
    )
    assert read_report(out, "page_counts") == {"all": len(set(query_idx)), "omitted": 0}


def test_page_clusters_align_with_categories(spark, training_data):
    rows = topics.wiki_page_clusters(spark, training_data).dropna().collect()

    counts = Counter((row.cluster_no, row.category) for row in rows)
    top_category_counts = {
        cluster: n for (cluster, _), n in reversed(counts.most_common())
    }
    assert sum(top_category_counts.values()) > 0.5 * len(rows)


def test_category_forest_predicts_held_out_pages(spark, training_data):
    rows = topics.wiki_category_forest(spark, training_data).collect()

    train_categories = {row.category for row in rows if row.subset == "train"}
    assert len(rows) == pages.wiki_plain_text(spark, training_data).count()
    assert all(row.prediction in train_categories for row in rows)
    assert all((row.subset == "unlabelled") == (row.category is None) for row in rows)
    assert (
        np.mean(
            [row.prediction == row.category for row in rows if row.subset == "test"]
        )
        > 0.6
    )
