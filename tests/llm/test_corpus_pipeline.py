import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    words,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages = ["aa", "bb"] * 50
    rows = [
        (i, generate_text(i, 80, lang), lang, f"src{i % 3 * 7}")
        for i, lang in enumerate(languages)
    ]
    long_text = " ".join(word * 400 for word in words(100, 80))
    rows += [(100, long_text, None, None), (None, generate_text(101, 80), "aa", "src0")]
    clean_ids = [(row[0],) for row in rows]
    rows += [
        (200, None, "aa", "src0"),
        (201, "", "aa", "src0"),
        (202, "404 – 500", "aa", "src0"),
    ]
    rows += [rows[3], (300, rows[4][1].replace(" ", "\n"), "aa", "src0")]
    rows += [(400, rows[6][1] + " tane", "aa", "src0")]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))

    columns, stage_outputs = docs_df.columns, []
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        run_stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df)
    lang_filtered, exact_deduped, near_deduped, mixed, packed = (
        collect_sorted_rows(df, "doc_id") for df in stage_outputs
    )

    assert (
        set(lang_filtered) == {*clean_ids, (300,), (400,)}
        and len(lang_filtered) == len(clean_ids) + 3
    )
    assert (
        set(exact_deduped) == {*clean_ids, (400,)}
        and len(exact_deduped) == len(clean_ids) + 1
    )
    assert near_deduped == clean_ids
    assert set(mixed) < set(clean_ids) and len(mixed) == len(set(mixed))
    assert set(packed) == set(mixed)
    tokens_before, tokens_after = (
        sum(len(text.split()) for (text,) in collect_sorted_rows(df, "text"))
        for df in stage_outputs[2:4]
    )
    assert 0.8 * tokens_before <= tokens_after < tokens_before


def test_pipeline_end_to_end(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    packed_df = corpus_pipeline.run(spark, input_dir)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet").join(
        packed_df, "doc_id", "left_semi"
    )
    assert 100 < docs_df.count() == docs_df.select("text").distinct().count()
    assert packed_df.filter("offset + length > 4096").count() == 0


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
