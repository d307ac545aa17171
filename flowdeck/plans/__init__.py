"""The jobs: reports built from the sources as DataFrame plans."""
