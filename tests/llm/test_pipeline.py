"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import random
import zlib
from string import ascii_lowercase

import corpus_pipeline
from slicewright.llm.packing import assemble_sequences
from slicewright.scratch import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.llm.test_toxicity import labels, generate_toxic_text


def write_tables(spark, folder, doc_rows: list[tuple], label_rows: list[tuple]) -> str:
    documents(spark, doc_rows).write.parquet(f"{folder}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(n, generate_prose(n, 90)) for n in range(200)] + [
        (None, generate_prose(200, 90)),
        (201, generate_prose(201, 20_000)),
    ]
    low_quality = [(300, None), (301, ""), (302, "too short"), (303, "buy now " * 60)]
    toxic = [(n, generate_toxic_text(n)) for n in range(400, 450)]
    duplicates = [
        clean[0],
        (500, clean[1][1].upper().replace("Ë", "ë").replace("É", "é")),
        (501, f"{clean[2][1]} more"),
    ]
    with_repeats = [
        (n, f"{generate_prose(n, 90)} {n}{generate_prose(999, 80)}{n % 10} end")
        for n in (600, 601)
    ]
    rows = [*clean, *low_quality, *toxic, *duplicates, *with_repeats]
    tables_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n >= 400)) for n in [*range(150), *range(400, 440)]],
    )

    without_repeats = [
        (n, text.replace(generate_prose(999, 80), "")) for n, text in with_repeats
    ]
    expected_by_stage = [
        [*clean, *toxic, *duplicates, *with_repeats],
        [*clean, *duplicates, *with_repeats],
        [*clean, *with_repeats],
        [*clean, *without_repeats],
    ]
    docs = input_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, tables_dir))
        assert docs.dtypes == input_df.dtypes
        assert_rows(docs.select("doc_id", "text"), expected)

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir).toArrow()
    expected = [chunk[:-1] for chunk in expected_pieces(expected_by_stage[-1], 1024)]
    assert_rows(chunks.select(["doc_id", "piece", "start", "length"]), expected)
    count_gapless_sequences(chunks, 1024)


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark):
    def generate_words(seed: int, n_words: int, word_length: int) -> str:
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=word_length)) for _ in range(n_words)
        )

    at_threshold = [
        generate_words(1, 51, 1),
        generate_words(2, 51, 4).replace(" ", "\n"),
        generate_words(3, 1, 400),
    ]
    below_threshold = [
        generate_words(4, 50, 1),
        generate_words(5, 50, 4),
        generate_words(6, 1, 399),
    ]
    cases = list(
        enumerate(
            (template, passage)
            for passage in at_threshold + below_threshold
            for template in ("<{}>", "({})")
        )
    )
    docs = documents(
        spark, [(n, template.format(passage)) for n, (template, passage) in cases]
    )
    expected = [
        (n, template.format("" if passage in at_threshold else passage))
        for n, (template, passage) in cases
    ]
    assert_rows(
        corpus_pipeline.remove_repeated_passages(spark, docs, "").select(
            "doc_id", "text"
        ),
        expected,
    )


def test_packing_stage_returns_token_ids_for_every_sequence(spark):
    rows = edge_case_rows(generate_prose(1, 2000))
    placements_df = materialize(
        corpus_pipeline.pack_sequences(spark, documents(spark, rows), "")
    )
    expected = [
        (*chunk, zlib.crc32(chunk[-1])) for chunk in expected_pieces(rows, 1024)
    ]
    assert_rows(
        placements_df.select("doc_id", "piece", "start", "length", "ids", "ids_crc32"),
        expected,
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(placements_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(placements_df.toArrow(), 1024)
    for chunk in placements_df.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])))
        == []
    )
