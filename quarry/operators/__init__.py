"""Table operators: relational building blocks, substrings, inclusion
dependencies and decision-tree classification."""
