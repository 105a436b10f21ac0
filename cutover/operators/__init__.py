"""DataFrame transformations that analyse a catalogue, a plan or its progress."""
