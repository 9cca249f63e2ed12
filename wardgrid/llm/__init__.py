"""Training-corpus operators: cleaning, deduplicating, scoring, mixing and archiving documents."""
