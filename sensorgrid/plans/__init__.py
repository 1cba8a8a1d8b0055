"""Named jobs composing sources and operators over a directory of platform tables."""
