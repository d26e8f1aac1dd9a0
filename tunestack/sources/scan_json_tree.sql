SELECT * FROM song_catalog WHERE starts_with(song_file, 'song_data/A/') AND ends_with(song_file, '.json')
