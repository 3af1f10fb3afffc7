"""File store jobs: manage employee folders and serve the photos in them as avatars."""
