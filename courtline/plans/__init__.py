"""The loads and the reports built on them, as compositions of the operators."""
