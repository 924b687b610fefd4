"""An exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, since the bitwise OR of many unrelated sets has every
bit set. The corpus is therefore partitioned into a forest:

1. `cells` assigns the distinct shingle sets to cells (blocking), so that any two similar sets share a cell.
2. `forest` splits each cell into trees of bounded size and runs tasks that join them against each other.
3. `signature_tree` implements the traversal within each task. Only these traversals decide whether two sets match.
4. `components` merges the matches into connected components, and `join` maps the result back to the documents.

Shingles are compared by 64-bit hashes, so two distinct shingles collide with a probability of 2^-64.
"""
