"""Command-line entry point for the corpus jobs: ``python -m tunewright.llm --help``."""

from tunewright.cli import main
from tunewright.llm import queries
from tunewright.llm.scratch import tidying

JOBS = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.deduplicated_texts,
    queries.chunk_fingerprints,
    queries.sentence_token_counts,
    queries.sampled_segmentations,
    queries.packed_pieces,
    queries.token_matrices,
)

if __name__ == "__main__":
    with tidying():
        main(jobs={job.__name__: job for job in JOBS})
