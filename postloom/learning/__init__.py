"""Models trained on postings to complement the manually maintained keyword rules."""
