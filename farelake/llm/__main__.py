"""Run a text operator from the command line: ``python -m farelake.llm COMMAND DATA [options]``."""

from farelake.__main__ import main
from farelake.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.leaked_secrets,
    queries.byte_pair_round_trip,
    queries.packed_sequences,
    queries.stored_tokens,
)

if __name__ == "__main__":
    main(jobs=COMMANDS)
