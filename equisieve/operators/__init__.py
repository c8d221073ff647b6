"""DataFrame-to-DataFrame operators over bars, universes, attempts and quotes."""
