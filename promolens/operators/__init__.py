"""DataFrame-to-DataFrame operators over canonical export rows and daily facts."""
