from batchworks.cli import main

main()
