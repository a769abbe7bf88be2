import corpus_pipeline
from tests.llm.corpora import (
    Doc,
    mutate_text,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_packs_all


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library):
    shared_passage = generate_text(0, 60)
    unique_prefix = generate_text(3, 200) + "."
    clean_docs = [
        Doc(1, f"{generate_text(1, 200)} {shared_passage}"),
        Doc(2, generate_text(2, 200, "bb"), None, None),
        Doc(9, "ung zwei", "bb"),
    ]
    rejected_docs = [
        Doc(3, None),
        Doc(4, "404 " * 50),
        Doc(5, clean_docs[0].text),
        Doc(6, mutate_text(clean_docs[1].text, 1, 2), "bb"),
    ]
    docs_df = with_clashing_columns(
        create_docs_df(
            spark,
            [
                *clean_docs,
                *rejected_docs,
                Doc(7, unique_prefix + shared_passage, source="books"),
            ],
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_packs_all(
        pieces, [*clean_docs, Doc(7, unique_prefix, source="books")], library, 2048
    )
