"""File store roots for staff folders, and settings for serving staff photos."""

LIVE_ROOT = "root-live"
ARCHIVE_ROOT = "root-archive"
AVATAR_URL = "https://assets.example/avatars"
AVATAR_EXTENSION = ".jpg"
AVATAR_TYPE = "image/jpeg"
