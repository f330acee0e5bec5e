"""The salon warehouse composed from the operators: normalisation, change log, load and sync."""
