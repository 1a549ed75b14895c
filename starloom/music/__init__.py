"""Listening activity: the song-play star schema, plus reports and models built on the same plays."""
