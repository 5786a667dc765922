"""DataFrame operators of the study, grouped by what they compute."""
