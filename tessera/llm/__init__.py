"""Text jobs for training data: quality, near duplicates, languages, mixing,
packing, secrets, licences, fingerprints, web archives and chat formatting."""
