from coursetally.cli import main

main()
