"""Column-level building blocks: text cleaning, stemming and seeded hashing."""
