"""Test each stage of the corpus pipeline, using the previous stage's output as its input."""

from collections import Counter

import pytest

import corpus_pipeline
from orderlake.llm.queries import read_table
from orderlake.session import stage
from tests.llm import plain
from tests.llm.corpora import read_rows


@pytest.fixture(scope="module")
def kept(spark, corpus, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    stage_outputs = {"documents": read_table(spark, corpus, "documents")}

    def stage_and_capture(df, label):
        return stage_outputs.setdefault(label.removeprefix("corpus-"), stage(df, label))

    output_dir = tmp_path_factory.mktemp("tokens")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stage", stage_and_capture)
        corpus_pipeline.run(spark, corpus, str(output_dir))
    assert list(output_dir.glob("records/*.bin"))
    return {name: df.collect() for name, df in stage_outputs.items()}


def test_stages_preserve_schema_and_row_values(kept):
    stage_names = ["documents", *(name for name, _ in corpus_pipeline.STAGES[:-1])]
    for upstream, downstream in zip(stage_names, stage_names[1:], strict=False):
        assert (
            kept[downstream][0].asDict().keys() == kept["documents"][0].asDict().keys()
        )
        assert set(kept[downstream]) <= set(kept[upstream]) and Counter(
            kept[downstream]
        ) != Counter(kept[upstream])


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(kept, corpus):
    labels = read_rows(corpus, "labels")
    retained_ids = {row.doc_id for row in kept["quality"]}
    assert {
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (1, 0)
    } <= retained_ids
    low_quality_ids = {
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (0, 0)
    }
    assert len(low_quality_ids & retained_ids) <= len(low_quality_ids) // 5


def test_near_dedup_keeps_lowest_id_per_group(spark, corpus, kept):
    deduped_raw_rows = corpus_pipeline.remove_near_duplicates(
        spark, read_table(spark, corpus, "documents"), corpus
    ).collect()
    for input_rows, output_rows in [
        (kept["quality"], kept["near_dedup"]),
        (kept["documents"], deduped_raw_rows),
    ]:
        fingerprints = {row: plain.simhash(row.text or "") for row in input_rows}
        groups = plain.components(
            fingerprints.values(), plain.find_hamming_pairs(fingerprints.values(), 2)
        )
        rows_by_id_desc = sorted(
            input_rows,
            key=lambda row: (row.doc_id is None, row.doc_id or 0),
            reverse=True,
        )
        min_id_by_group = {
            groups[fingerprints[row]]: row.doc_id for row in rows_by_id_desc
        }
        assert Counter(
            (groups[fingerprints[row]], row.doc_id) for row in output_rows
        ) == Counter(min_id_by_group.items())


def test_decontamination_drops_exactly_the_contaminated_documents(kept, corpus):
    items = read_rows(corpus, "benchmark")
    hits = {
        row: plain.measure_contamination(row.text or "", items)
        for row in kept["near_dedup"]
    }
    assert set(kept["decontamination"]) == {
        row
        for row, (n_words, n_hit, _) in hits.items()
        if not n_hit or 20 * n_hit < n_words
    }


def test_each_source_is_within_half_a_document_of_its_target(kept):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for row in kept["decontamination"]:
        size = len(plain.words(row.text or ""))
        sizes[row.source] += size
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], size)
        sampled_words[row.source] += size * kept["mixing"].count(row)
    for source, target in plain.compute_mix_targets(sizes).items():
        assert abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2 + 1
    assert max(Counter(kept["mixing"]).values()) == 2


def test_tokenizes_every_mixed_row_including_repeats(kept):
    expected = Counter(
        (row.doc_id, len(plain.encode_text(row.text)) + 1) for row in kept["mixing"]
    )
    assert (
        Counter((row.doc_id, row.n_tokens) for row in kept["token_records"]) == expected
    )
